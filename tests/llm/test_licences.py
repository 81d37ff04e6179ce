import pytest

from shoplens.llm.licences import licence_notices, licence_notices_job, passages

# Texts made up for this test.
LINES = {
    1: ("Plain words here.\nLicensed under the Apache License, Version 2.0.", [(1, "apache")]),
    2: ("Released under the MIT License.\r\n\r\nReleased under the MIT license", [(0, "mit"), (2, "mit")]),
    3: ("He showed his hunting licence to the warden and went on.", []),
    4: ("This work is licensed under the GNU General Public License, version 3.", [(0, "gpl")]),
    5: (None, []), 6: ("", []), 7: ("license", []), 8: ("word " * 20000 + "\nLicensed under CC BY-NC 4.0.", [(1, "cc")]),
    9: ("Use and redistribution in source and binary forms, with or without modification, are permitted.", [(0, "bsd")]),
    10: ("The code in this project is written by volunteers and Licensed under the Apache License, Version 2.0.", [(0, "apache")]),
    11: ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
         "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
         "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
         "Software is furnished to do so, subject to the following conditions:", [(0, "mit")]),
    12: ("word " * 3000 + "This work is licensed under the GNU General Public License, version 3. " + "more " * 3000, [(0, "gpl")]),
    13: ("This project is MIT licensed.", [(0, "mit")]), 14: ("SPDX-License-Identifier: Apache-2.0", [(0, "apache")]),
    15: ("Released under the GPLv3.", [(0, "gpl")]), 16: ("Dieses Werk steht unter der MIT-Lizenz.", [(0, "mit")]),
    17: ("Publié sous licence MIT.", [(0, "mit")]), 18: ("Released under the Boost Software License 1.0.", [(0, "boost")]),
    19: ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
         "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
         [(0, "lgpl")]),
    20: ("Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
         "compiled binary, for any purpose, commercial or non-commercial, and by any means.", [(0, "public_domain")]),
    21: ("You may choose between the MIT License and the Apache License, Version 2.0.", [(0, "apache"), (0, "mit")]),
    22: ("A student at MIT lost her licence to fly an Apache helicopter.", []),
}


def test_finds_families_and_leaves_other_text(spark):
    filler = [(i, f"some other text number {i}\nand a second line of it", "f") for i in range(100, 160)]
    docs = spark.createDataFrame([(i, t, "f") for i, (t, _) in LINES.items()] + filler, "doc_id long, text string, family string")
    got = sorted((r.doc_id, r.paragraph, r.family) for r in licence_notices(docs).collect())
    assert got == [(i, p, f) for i, (_, found) in LINES.items() for p, f in found]


def test_every_run_of_twenty_words_stands_in_one_passage(spark):
    sizes = [1, 19, 20, 21, 40, 41, 59, 60, 61, 79, 80, 100, 101, 3000]
    docs = spark.createDataFrame([(n, "  " + " ".join(map(str, range(n))) + " ") for n in sizes], "doc_id long, text string")
    found = {n: [] for n in sizes}
    for row in passages(docs).collect():
        found[row.doc_id].append([int(word) for word in row.passage.split()])
    for n in sizes:
        held = {start for part in found[n] for start in range(part[0], part[-1] - 18)}
        assert held == set(range(max(0, n - 19))) and {word for part in found[n] for word in part} == set(range(n))
        assert len(found[n]) == max(1, -(-(n - 20) // 40))


def test_empty_table(spark):
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", ["sf0.01"])
def test_job_finds_the_stated_licences(spark, data_root, size):
    got = {(r.doc_id, r.family) for r in licence_notices_job(spark, f"{data_root}/{size}").collect()}
    stated = {"Apache License": "apache", "MIT License": "mit", "GNU General": "gpl", "under CC BY": "cc"}
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()
    assert got == {(r.doc_id, family) for r in docs for name, family in stated.items() if name in (r.text or "")}
