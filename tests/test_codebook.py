"""Dictionary encoding is lossless, even when only some values fit in the dictionary."""

import pytest

from mixprep.operators.codebook import DictionaryEncoder


@pytest.mark.parametrize("limit", [1, 100])
def test_encoding_round_trips_without_collisions(spark, monkeypatch, limit):
    monkeypatch.setattr("mixprep.operators.codebook.MAX_CODES", limit)
    # The last two short names are synthetic, deliberately invalid UTF-8.
    short_names = [b"A", b"a", b"A ", b"", b"000", b"=", b"=000", b"\x80", b"x\xe2"]
    names = [(name,) for name in (*short_names, b"A", b"long" * 100, None)]
    df = spark.createDataFrame(names, "raw binary").selectExpr(
        "raw", "string(raw) AS name"
    )
    encoder = DictionaryEncoder(df, "name")
    encoded_df = encoder.encode(df, "name")

    distinct_codes = {
        row.name for row in encoded_df.selectExpr("hex(name) AS name").collect()
    }
    assert len(distinct_codes) == len(set(names)) and None in distinct_codes
    assert encoded_df.filter("name NOT LIKE '=%'").distinct().count() == min(
        limit, len(short_names)
    )
    assert encoder.decode(encoded_df, "name").filter(
        "binary(name) <=> raw"
    ).count() == len(names)
