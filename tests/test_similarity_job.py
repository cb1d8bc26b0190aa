import os

import pytest

SAMPLE_CSV = """1,A,3,12/1/2010  8:26:00 AM,2.5
1,B,2,12/1/2010  8:26:00 AM,2.3
1,C,1,12/1/2010  8:26:00 AM,3.5
2,A,3,13/1/2010  9:26:00 AM,2.5
2,C,3,13/1/2010  9:26:00 AM,4.5
2,DD,3,13/1/2010  9:26:00 AM,3.7
3,A,1,14/1/2011  8:33:00 AM,2.5
3,B,3,14/1/2011  8:33:00 AM,2.3
3,C,1,14/1/2011  8:33:00 AM,3.5
3,DD,1,14/1/2011  8:33:00 AM,3.7
"""


def write_csv(folder, text, name="part.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def lines_of(path):
    out = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name)) as f:
            out.extend(f.read().splitlines())
    return out


# Made-up bad delivery lines for the test: a header, a cancellation id, ISO and empty dates.
BAD_LINES = (
    "InvoiceNo,Description,,InvoiceDate,\n"
    "C536379,A,1,12/1/2010  8:26:00 AM,1.0\n"
    "7,A,1,2010-12-01 08:26:00,1.0\n"
    "8,B,1,,1.0\n"
)


def test_command_writes_the_lines_and_reports_bad_arguments(spark, scratch):
    import submit_similarity_join as command

    write_csv(f"{scratch}/in", SAMPLE_CSV)
    target = f"{scratch}/out"
    assert command.main([f"{scratch}/in", target, "0.5"]) == 0
    assert lines_of(target) == ["(1,3):0.75", "(2,3):0.75"]
    assert command.main([f"{scratch}/in", target, "0.5"]) == 2  # the folder exists
    assert command.main([f"{scratch}/in", f"{scratch}/other", "0"]) == 2
    assert command.main([f"{scratch}/in"]) == 2
