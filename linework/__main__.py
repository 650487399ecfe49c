"""Command line: ``python -m linework JOB ARGS...`` runs a text-file job on Spark.

    word-count IN OUT
    ranked-paths IN COUNTS REPORT [--fold-case] [--skip FILE]... [--replace]
    ranked-links IN COUNTS REPORT [--fold-case] [--skip FILE]... [--replace]
    common-friends IN OUT
    prime-filter IN PRIMES [--compat] [--replace]
    prime-products IN PRIMES PRODUCTS [--compat] [--replace]
    sort-by-count IN OUT [--replace]
    current-output OUT

With ``--replace`` a job can be run again for the same outputs: each run writes a folder of
its own below them, and ``current-output`` prints the one of the last finished run.

The session comes from ``spark-submit`` (master, memory and
``spark.checkpoint.dir`` as configured there).
"""

from __future__ import annotations

import argparse
import json
import sys

from linework.plans import textjobs
from linework.session import build_session
from linework.sources.outputs import current_output


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linework")
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, *paths, patterns=False, compat=False, replace=True):
        s = sub.add_parser(name)
        for path in paths:
            s.add_argument(path)
        if patterns:
            s.add_argument("--fold-case", action="store_true", help="lower-case lines first")
            s.add_argument("--skip", action="append", default=[], help="file of regexes to delete")
        if compat:
            s.add_argument("--compat", action="store_true", help="negative numbers pass as primes, products wrap to 32 bits")
        if replace:
            s.add_argument("--replace", action="store_true", help="replace the outputs of earlier runs")
        return s

    add("word-count", "input", "output", replace=False)
    add("ranked-paths", "input", "counts", "report", patterns=True)
    add("ranked-links", "input", "counts", "report", patterns=True)
    add("common-friends", "input", "output", replace=False)
    add("prime-filter", "input", "primes", compat=True)
    add("prime-products", "input", "primes", "products", compat=True)
    add("sort-by-count", "input", "output")
    add("current-output", "output", replace=False)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"linework-{args.job}")
    if args.job == "current-output":
        print(current_output(spark, args.output))
        return 0
    if args.job == "word-count":
        report = textjobs.word_count(spark, args.input, args.output)
    elif args.job == "ranked-paths":
        report = textjobs.ranked_paths(spark, args.input, args.counts, args.report,
                                       not args.fold_case, args.skip, args.replace)
    elif args.job == "ranked-links":
        report = textjobs.ranked_links(spark, args.input, args.counts, args.report,
                                       not args.fold_case, args.skip, args.replace)
    elif args.job == "common-friends":
        report = textjobs.common_friends(spark, args.input, args.output)
    elif args.job == "prime-filter":
        report = textjobs.prime_filter(spark, args.input, args.primes, args.compat, args.replace)
    elif args.job == "prime-products":
        report = textjobs.prime_products(spark, args.input, args.primes, args.products, args.compat, args.replace)
    else:
        report = textjobs.sort_by_count(spark, args.input, args.output, args.replace)
    print(json.dumps({"job": args.job, "counters": report.counters, "outputs": report.outputs}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
