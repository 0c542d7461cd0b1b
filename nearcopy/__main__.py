"""Command line: score every pair of ``.txt`` files below one or more folders.

    python -m nearcopy FOLDER [FOLDER ...] [--shingle-size K] [--hashes N] [--out DIR]

Prints one ``Similarity between "A" and "B": P%`` line per pair (or writes
them as a text folder with ``--out``) and reports unreadable files on stderr.
"""

from __future__ import annotations

import argparse
import sys

from nearcopy.params import NUM_HASHES, SHINGLE_SIZE, check_num_hashes, check_shingle_size
from nearcopy.plans.documents import folder_pair_scores
from nearcopy.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nearcopy", description=__doc__.splitlines()[0])
    parser.add_argument("folders", nargs="+")
    parser.add_argument("--shingle-size", type=int, default=SHINGLE_SIZE)
    parser.add_argument("--hashes", type=int, default=NUM_HASHES)
    parser.add_argument("--out", help="write report lines as a text folder instead of printing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    k = check_shingle_size(args.shingle_size)
    n = check_num_hashes(args.hashes)
    spark = build_session(args.master)
    scores, errors = folder_pair_scores(spark, args.folders, k, n)
    for row in errors.toLocalIterator():
        print(f"could not read {row.doc_id}: {row.error}", file=sys.stderr)
    if args.out:
        scores.select("line").write.mode("overwrite").text(args.out)
    else:
        for row in scores.orderBy("doc_a", "doc_b").select("line").toLocalIterator():
            print(row.line)
    return 0


if __name__ == "__main__":
    sys.exit(main())
