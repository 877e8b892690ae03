"""Helpers that several corpus operators share."""

from cardlake.llm.common import perhaps_known


def test_perhaps_known_keeps_every_known_row_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id) AS id", "repeat('x', 5) AS text")
    known = rows.where("id % 100 = 0 OR id IS NULL").select("id")
    kept = perhaps_known(rows, known, ["id"])
    assert kept.columns == rows.columns
    assert kept.join(known, kept["id"].eqNullSafe(known["id"]), "left_semi").count() == known.count() == 201
    assert kept.count() < 220
    assert perhaps_known(rows, known, ["id"], cells=1 << 10).count() > 220  # too few cells let more through, and lose none
    assert perhaps_known(rows, known.where("false"), ["id"]).isEmpty()
