import gzip

import pytest
from pyspark.errors import AnalysisException

from cellweave.sources.text import read_text_files


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_reads_multiple_files_in_single_scan(spark, tmp_path, capsys):
    files = {
        f"s{n}": write_lines(
            tmp_path / f"s{n}" / "counts.csv", f"head {n}", f"body {n}"
        )
        for n in range(40)
    }
    lines_df = read_text_files(spark, files)
    lines_df.explain()
    assert capsys.readouterr().out.count("FileScan text") == 1
    prefixes = list(enumerate(["head", "body"]))
    assert rows(lines_df) == [
        (n, line_no, f"s{n}", f"{prefix} {n}")
        for n in range(40)
        for line_no, prefix in prefixes
    ]


def test_part_file_is_included_in_every_matching_input(spark, tmp_path):
    write_lines(tmp_path / "text" / "part-0", "a")
    second_part = write_lines(tmp_path / "text" / "part-1", "b", "c")
    df = read_text_files(
        spark,
        {
            "whole": str(tmp_path / "text"),
            "twice": [second_part, f"{tmp_path}/text/*-1"],
        },
    )
    folder_rows = [(0, line_no, "whole", line) for line_no, line in enumerate("abc")]
    assert rows(df) == folder_rows + [
        (n, line_no, "twice", line) for n in (1, 2) for line_no, line in enumerate("bc")
    ]


def test_reads_special_character_paths_and_gzipped_parts(spark, tmp_path):
    folder = tmp_path / "dataset=a%2Fb c+é"
    write_lines(folder / "1 [x]{y,z}*?.txt", "a")
    (folder / "2.gz").write_bytes(gzip.compress(b"b\n"))
    write_lines(folder / "_SUCCESS", "hidden")
    assert rows(read_text_files(spark, {"s": str(folder)})) == [
        (0, 0, "s", "a"),
        (0, 1, "s", "b"),
    ]


def test_empty_files_keep_file_ids_and_missing_files_raise(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    empty_paths = [str(tmp_path / "folder"), write_lines(tmp_path / "empty.txt")]
    assert rows(read_text_files(spark, {"s": empty_paths[0]})) == []
    assert rows(
        read_text_files(
            spark, {"s": [*empty_paths, write_lines(tmp_path / "full.txt", "a")]}
        )
    ) == [(2, 0, "s", "a")]
    with pytest.raises(AnalysisException):
        read_text_files(spark, {"s": str(tmp_path / "missing.txt")})
