"""The similarity job as a command: ``spark-submit submit_similarity_join.py INPUT OUTPUT TAU``.

Reads the headerless five-field CSV log in INPUT, and writes the ``(id1,id2):sim`` lines of
all invoice pairs from different years with a Jaccard similarity of at least TAU to the new
folder OUTPUT. Lines with an unreadable id or date are left out, and their number is printed.
Ends with an error status on bad arguments or if OUTPUT exists.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from simprep.plans.similarity_job import similarity_job


def main(arguments: list[str]) -> int:
    if len(arguments) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    source, target, tau = arguments
    try:
        report = similarity_job(SparkSession.builder.getOrCreate(), source, target, float(tau), on_bad="drop")
    except (ValueError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 2
    print(f"lines left out: {report.bad_lines}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
