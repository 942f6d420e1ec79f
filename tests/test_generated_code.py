"""Test that whole-stage codegen for cleansing stays within the JVM's JIT method size limit."""

import re

from tests.support import RAW_CSV_HEADER, RAW_CSV_RECORD, write_lines
from tillwash import clean_retail
from tillwash.session import temporary_settings
from tillwash.sources.mixed_csv import read_mixed_extract

HUGE_METHOD_LIMIT = 8_000


def test_mixed_schema_codegen_stays_within_huge_method_limit(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "a.csv", f"{RAW_CSV_HEADER},Note,Till", f"{RAW_CSV_RECORD},gift,7"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        raw_df = read_mixed_extract(spark, str(tmp_path))
        clean_retail(raw_df, keep=["note", "till"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
