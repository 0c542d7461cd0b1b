"""Loading a folder tree. The files are written by the test; their texts are made up."""

import os

from nearcopy.sources.folder import load_folder, load_folders


def _tree(base, files):
    for rel, data in files.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


TREE = {
    "a.txt": b"line one\r\nline two",
    "sub/a.txt": b"nested",
    "k=v/p.txt": b"partition-like folder",
    "dir.txt/i.txt": b"inside a folder named like a file",
    "a b+c%.txt": b"odd name",
    "bom.txt": b"\xef\xbb\xbfhi",
    "empty.txt": b"",
    "_u.txt": b"underscore",
    ".d.txt": b"dot",
    "_h/x.txt": b"hidden folder",
    "U.TXT": b"upper case suffix",
    "n.md": b"markdown",
    "bad.txt": b"a\xffb",
}


def test_folder_selection_and_decoding(spark, scratch):
    _tree(scratch, TREE)
    texts, errors = load_folder(spark, scratch)
    got = {r.doc_id: r.text for r in texts.collect()}
    assert got == {
        "a.txt": "line one\r\nline two",
        "sub/a.txt": "nested",
        "k=v/p.txt": "partition-like folder",
        "dir.txt/i.txt": "inside a folder named like a file",
        "a b+c%.txt": "odd name",
        "bom.txt": "﻿hi",
        "empty.txt": "",
        "_u.txt": "underscore",
        ".d.txt": "dot",
        "_h/x.txt": "hidden folder",
    }
    assert {(r.doc_id, r.error) for r in errors.collect()} == {("bad.txt", "invalid utf-8")}


def test_later_root_replaces_same_key(spark, scratch):
    first, second = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    _tree(first, {"a.txt": b"old", "only.txt": b"kept"})
    _tree(second, {"a.txt": b"new", "bad.txt": b"\xff"})
    merged, errors = load_folders(spark, [first, second])
    assert {r.doc_id: r.text for r in merged.collect()} == {"a.txt": "new", "only.txt": "kept"}
    assert [r.doc_id for r in errors.collect()] == ["bad.txt"]


def test_large_trees_are_listed_in_several_rounds(spark, scratch):
    files = {f"{a}/{b}/{c}.txt": b"x" for a in "abc" for b in "de" for c in range(4)} | {"/".join("deep" * 3) + "/z.txt": b"z"}
    _tree(scratch, files)
    texts, errors = load_folder(spark, scratch, entries=2)
    assert sorted(r.doc_id for r in texts.collect()) == sorted(files) and errors.isEmpty()


def test_a_single_file_and_an_empty_folder(spark, scratch):
    _tree(scratch, {"one.txt": b"1", "sub/two.md": b"2"})
    assert [(r.doc_id, r.text) for r in load_folder(spark, f"{scratch}/one.txt")[0].collect()] == [("", "1")]
    assert load_folder(spark, f"{scratch}/sub")[0].isEmpty()


def test_a_file_that_cannot_be_opened_is_reported(spark, scratch):
    from pyarrow import fs

    from nearcopy.sources import folder

    _tree(scratch, {"a.txt": b"1"})
    found = list(folder._walk(f"{scratch}/missing", fs.LocalFileSystem(), 10))
    assert found == [(None, f"{scratch}/missing", None, found[0][3])] and found[0][3].startswith("unreadable: ")
