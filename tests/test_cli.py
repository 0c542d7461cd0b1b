"""The command line scores every pair of .txt files of a folder tree."""

import os

from nearcopy.__main__ import main


def test_command_line_prints_every_pair_and_reports_unreadable_files(spark, scratch, capsys):
    root = os.path.join(scratch, "in")
    os.makedirs(os.path.join(root, "sub"))
    files = {
        "a.txt": b"The quick brown fox jumps over the lazy dog.",
        "sub/b.txt": b"The quick brown fox jumps over the lazy dog!",
        "empty.txt": b"",
        "bad.txt": b"caf\xe9 stray latin-1 byte",  # made up for the test: not valid UTF-8
        "note.md": b"not a .txt file",
    }
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    assert main([root]) == 0
    out, err = capsys.readouterr()
    assert out.splitlines() == [
        'Similarity between "a.txt" and "empty.txt": 0.00%',
        'Similarity between "a.txt" and "sub/b.txt": 100.00%',
        'Similarity between "empty.txt" and "sub/b.txt": 0.00%',
    ]
    assert "could not read bad.txt: invalid utf-8" in err
