"""The text-file jobs and the command line, from input files to output files."""

from __future__ import annotations

import glob
import os

import pytest

from linework.__main__ import main
from linework.plans import tallies, textjobs
from linework.sources.patterns import InvalidPatternError


def write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def read_parts(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def log_line(target):
    return f'h - - [01/Oct/2026:00:00:00 +0000] "GET {target} HTTP/1.1" 200 5'


def test_ranked_paths_from_text_with_skip_files(spark, tmp_dir):
    src = write(f"{tmp_dir}/log.txt", [log_line("/a?x=1"), log_line("/A.HTML"), log_line("/b.css")])
    skip1 = write(f"{tmp_dir}/skip1.txt", [r"\.html"])
    skip2 = write(f"{tmp_dir}/skip2.txt", [r"\.css", r"\.html"])
    report = textjobs.ranked_paths(spark, src, f"{tmp_dir}/c", f"{tmp_dir}/r",
                                   case_sensitive=False, skip_files=[skip1, skip2])
    assert read_parts(f"{tmp_dir}/r") == ["1\t/b", "2\t/a"]
    assert report.counters == {"lines": 3, "malformed": 0}


def test_invalid_skip_file_stops_the_job(spark, tmp_dir):
    src = write(f"{tmp_dir}/log.txt", [log_line("/a")])
    bad = write(f"{tmp_dir}/bad.txt", ["[unclosed"])
    with pytest.raises(InvalidPatternError):
        textjobs.ranked_paths(spark, src, f"{tmp_dir}/c", f"{tmp_dir}/r", skip_files=[bad])
    assert not os.path.exists(f"{tmp_dir}/c")


def test_command_line_jobs(spark, tmp_dir):
    words = write(f"{tmp_dir}/words.txt", ["the cat  the", "", "The\tcat,"])
    assert main(["word-count", words, f"{tmp_dir}/wc"]) == 0
    assert read_parts(f"{tmp_dir}/wc") == ["The\t1", "cat\t1", "cat,\t1", "the\t2"]
    friends = write(f"{tmp_dir}/friends.txt", ["A->B C D", "B->A C", "C->D B A", "D->A C", "E->A"])
    assert main(["common-friends", friends, f"{tmp_dir}/cf"]) == 0
    assert read_parts(f"{tmp_dir}/cf")[:2] == ["A+B\tC  | 1", "A+C\tB D  | 2"]
    ints = write(f"{tmp_dir}/ints.txt", ["0", "1", "2", "3", "4", "9"])
    assert main(["prime-products", ints, f"{tmp_dir}/p", f"{tmp_dir}/q"]) == 0
    assert sorted(read_parts(f"{tmp_dir}/q")) == sorted(["4\t2 | 2", "6\t3 | 2", "6\t2 | 3", "9\t3 | 3"])
    tallies = write(f"{tmp_dir}/t.txt", ["a\t10", "c\t9", "b\t9\textra", "\t-1"])
    assert main(["sort-by-count", tallies, f"{tmp_dir}/s"]) == 0
    assert read_parts(f"{tmp_dir}/s") == ["-1\t", "9\tb", "9\tc", "10\ta"]
    html = write(f"{tmp_dir}/h.txt", ['<a href="/a"><a href="/b">', '<link href="/a">', '<a href="/c">'])
    assert main(["ranked-links", html, f"{tmp_dir}/lc", f"{tmp_dir}/lr"]) == 0
    assert read_parts(f"{tmp_dir}/lr") == ["1\t/c", "2\t/a"]


def test_outputs_may_not_overlap_inputs(spark, tmp_dir):
    src = write(f"{tmp_dir}/in.txt", ["a\t1"])
    with pytest.raises(ValueError):
        textjobs.sort_by_count(spark, src, src)
    with pytest.raises(ValueError):
        textjobs.ranked_paths(spark, f"{tmp_dir}/logs/x.txt", f"{tmp_dir}/logs", f"{tmp_dir}/r")
    with pytest.raises(ValueError):
        textjobs.ranked_paths(spark, src, f"{tmp_dir}/out", f"{tmp_dir}/out/report")
    assert open(src, encoding="utf-8").read() == "a\t1\n"
