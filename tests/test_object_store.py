"""Objects read by bucket and key come back line for line."""

import os

from ledgerlake.sources.object_store import ObjectStore, object_manifest, read_object_lines


def _put(root, bucket, key, text):
    path = os.path.join(root, bucket, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_reads_every_object_below_a_prefix(spark, work_dir):
    root = _local(work_dir)
    # Made-up landed files: a blank line, a carriage return, a line of spaces
    # and a file without a final newline.
    _put(root, "drops", "orders/2024-01-01/a.csv", "order_id,customer\n1,Ann\n\n2,Bo\r\n   \n")
    _put(root, "drops", "orders/2024-01-02/b.csv", "order_id,customer\n3,Cy")
    _put(root, "drops", "other/c.csv", "not,read\n")
    store = ObjectStore(scheme="file", root=root)
    rows = sorted(tuple(r) for r in read_object_lines(spark, store, "drops", "orders/").collect())
    assert rows == sorted([
        ("orders/2024-01-01/a.csv", "order_id,customer"),
        ("orders/2024-01-01/a.csv", "1,Ann"),
        ("orders/2024-01-01/a.csv", ""),
        ("orders/2024-01-01/a.csv", "2,Bo\r"),
        ("orders/2024-01-01/a.csv", "   "),
        ("orders/2024-01-02/b.csv", "order_id,customer"),
        ("orders/2024-01-02/b.csv", "3,Cy"),
    ])


def test_reads_one_object_by_key(spark, work_dir):
    root = _local(work_dir)
    _put(root, "drops", "orders/x.jsonl", '{"order_id": 1}\n{"order_id": 2}\n')
    store = ObjectStore(scheme="file", root=root)
    rows = sorted(tuple(r) for r in read_object_lines(spark, store, "drops", "orders/x.jsonl").collect())
    assert rows == [("orders/x.jsonl", '{"order_id": 1}'), ("orders/x.jsonl", '{"order_id": 2}')]


def test_s3a_store_addresses_bucket_and_key():
    store = ObjectStore(endpoint="http://store.example:9000", path_style=True)
    assert store.uri("landing", "/orders/a.csv") == "s3a://landing/orders/a.csv"
    opts = store.options()
    assert opts["fs.s3a.endpoint"] == "http://store.example:9000"
    assert opts["fs.s3a.path.style.access"] == "true"
    assert "fs.s3a.access.key" not in opts


def test_manifest_lists_size_and_digest_of_each_object(spark, work_dir):
    import hashlib

    root = _local(work_dir)
    texts = {"orders/a.csv": "id\n1\n", "orders/sub/b.csv": "id\n2\n3\n"}
    for key, text in texts.items():
        _put(root, "drops", key, text)
    store = ObjectStore(scheme="file", root=root)
    got = {r.object_key: (r.size_bytes, r.sha256)
           for r in object_manifest(spark, store, "drops", "orders/").collect()}
    assert got == {k: (len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items()}
