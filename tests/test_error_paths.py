"""Expected failures: strict reads, refused publishes, ambiguous merges and failing gates."""

import pytest
from ledgerlake.operators.quality import QualityError, checks_table, contract_gate, gate, schema_contract
from ledgerlake.sources.landed import BadRecordError, read_csv_lines, read_jsonl_lines

LINES = "file_name string, line_no int, line string"


def _lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_csv_keeps_a_bad_line_and_strict_read_raises(spark):
    # Made-up landed file: line 3 has a text amount, line 4 a missing field.
    lines = _lines(spark, "drops/a.csv", [
        "order_id,customer,country,amount,created_at",
        "1,Ann,DE,12.50,2024-01-02",
        "2,Bo,FR,twelve,2024-01-03",
        "3,Cy,GB,4.00",
        "",
        '4,"Dee, Jr",US,7,2024-01-04\r',
    ])
    rows = {r.line_no: r for r in read_csv_lines(lines).collect()}
    assert sorted(rows) == [2, 3, 4, 6]
    assert rows[2].bad_record is None and str(rows[2].amount) == "12.50"
    assert rows[3].bad_record == "2,Bo,FR,twelve,2024-01-03" and rows[3].order_id is None
    assert rows[4].bad_record == "3,Cy,GB,4.00"
    assert rows[6].customer == "Dee, Jr" and rows[6].bad_record is None
    with pytest.raises(BadRecordError, match="line 3"):
        read_csv_lines(lines, strict=True)


def test_jsonl_bad_value_is_null_and_strict_read_raises(spark):
    # Made-up landed file: a string order id, a broken object and a null amount.
    lines = _lines(spark, "drops/b.jsonl", [
        '{"order_id": 1, "customer": "Ann", "country": "DE", "amount": 12.5, "created_at": "2024-01-02"}',
        '{"order_id": "x", "customer": "Bo", "amount": "3.10", "created_at": "2024-01-03"}',
        '{"order_id": 3, "customer": ',
        '{"order_id": 4, "customer": "Dee", "amount": null, "created_at": "2024-01-05"}',
    ])
    rows = {r.line_no: r for r in read_jsonl_lines(lines).collect()}
    assert rows[1].corrupt_record is None and str(rows[1].amount) == "12.50"
    assert rows[2].order_id is None and str(rows[2].amount) == "3.10" and rows[2].corrupt_record is not None
    assert rows[3].customer is None and rows[3].corrupt_record == '{"order_id": 3, "customer": '
    assert rows[4].amount is None and rows[4].corrupt_record is None
    with pytest.raises(BadRecordError, match="line 2"):
        read_jsonl_lines(lines, strict=True)


def test_gates_raise_on_failing_checks_and_contracts(spark):
    counts = spark.createDataFrame([(0, 3)], "not_null bigint, unique bigint")
    table = checks_table(counts)
    assert gate(table, fatal=["not_null"]) is table
    with pytest.raises(QualityError, match="unique"):
        gate(table)
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    assert contract_gate(schema_contract(df, [("id", "BIGINT"), ("name", "STRING")])) is not None
    with pytest.raises(QualityError, match="name"):
        contract_gate(schema_contract(df, [("id", "BIGINT"), ("name", "INT")]))
    with pytest.raises(QualityError, match="empty"):
        contract_gate(schema_contract(df.limit(0), [("id", "BIGINT"), ("name", "STRING")]))
