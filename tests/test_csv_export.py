"""Import of a made-up CSV export with columns in another order, a text over two lines, and damaged records."""
from __future__ import annotations

import os

import pytest

from orderlens.sources.csv_export import import_export, import_report

REVIEWS = """review_score,order_id,review_id,review_comment_message,note
5,o1,r1,"She said ""fine"",
  and left. ",x
1,o2,r2,,
2,o3
nan,o4,r4,bad score,
3,o5,r5,"",y
3,o6,r6,too,many,fields
"""


def test_records_are_loaded_or_rejected_whole(spark, tmp_path):
    (tmp_path / "order_reviews.csv").write_text(REVIEWS, newline="")
    found = import_export(spark, str(tmp_path), str(tmp_path / "typed"), ("order_reviews",))
    rows = {r.review_id: r for r in found.tables["order_reviews"].collect()}
    assert {i: r.review_score for i, r in rows.items()} == {"r1": 5, "r2": 1, "r5": 3}
    assert rows["r1"].review_comment_message == 'She said "fine",\n  and left. '
    assert rows["r2"].review_comment_message is rows["r5"].review_comment_message is rows["r1"].review_comment_title is None
    rejected = {r.record.strip(): r.reason for r in found.rejected.collect()}
    assert rejected == {"2,o3": "wrong number of fields", "3,o6,r6,too,many,fields": "wrong number of fields",
                        "nan,o4,r4,bad score,": "review_score is no int"}
    report = {r.column_name: r for r in import_report(found).collect()}
    assert report["review_score"][2:] == (3, 3, 0, 3, None) and report["review_comment_title"][2:] == (3, 3, 3, 0, 0)
    assert report["review_comment_message"][2:] == (3, 3, 2, 1, 29)


def test_a_missing_column_is_named(spark, tmp_path):
    os.makedirs(tmp_path / "sellers.csv")
    (tmp_path / "sellers.csv" / "part.csv").write_text("seller_id,seller_city\na,b\n")
    with pytest.raises(ValueError, match="seller_zip_code_prefix, seller_state"):
        import_export(spark, str(tmp_path), str(tmp_path / "typed"), ("sellers",))
