"""Licence notices: what is learned from, and several notices on a line."""

from __future__ import annotations

from cadenza.llm import licences


def test_lines_are_drawn_from_all_of_the_alphabet(spark, monkeypatch):
    monkeypatch.setattr(licences, "PARAGRAPHS", 50)
    docs = spark.createDataFrame([(i, f"{i:03} first\n{i:03} second") for i in range(500)], "doc_id long, text string")
    lines = licences.sample_lines(docs)
    assert len(lines) == 50 and sum(line >= "250" for line in lines) > 10


def test_every_notice_on_a_line_is_found():
    """Made-up documents with notices."""
    other = [f"the {a} house under the {b} hill is open to the public" for a in ("old", "red", "wide") for b in ("green", "low", "far")]
    model = licences.train(other * 5)
    long = " ".join(other * 4)
    texts = {"Licensed under the MIT License or the Apache License, Version 2.0.": ["mit", "apache-2.0"],
             "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": ["cc-by-nc"] * 2,
             f"{long} Released under the MIT License. {long} Licensed under CC BY 4.0. {long}": ["mit", "cc-by"],
             "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
             "Released under the BSD License.": ["bsd"], long: []}
    assert {t: [family for _, family, *_ in model.notices(t)] for t in texts} == texts
    for notices in licences.NOTICES.values():
        assert all(len(model.notices(n)) == 1 for n in notices)


def test_licences_of_similar_wording():
    """Made-up notices in the usual words; licences without a family give none."""
    other = [f"the {a} house under the {b} hill is open to the public" for a in ("old", "red", "wide") for b in ("green", "low", "far")]
    model = licences.train(other * 5)
    texts = {"Licensed under the GNU Affero General Public License version 3.": ["agpl-3.0"],
             "SPDX-License-Identifier: AGPL-3.0-or-later": ["agpl-3.0"],
             "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
             "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": ["gpl-2.0"],
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": ["gpl-3.0"],
             "Made available under the Eclipse Public License 2.0.": ["epl-2.0"],
             "Licensed under the Educational Community License, Version 2.0.": [],
             "Licensed under the Apache License, Version 1.1.": [],
             "This text is licensed under the GNU Free Documentation License, version 1.3.": [],
             "Licensed under the Open Software License, Version 3.0.": [],
             "Licensed under CC BY 4.0.": ["cc-by"], "Licensed under CC BY-ND 4.0.": ["cc-by-nd"],
             "Licensed under CC BY-SA 4.0.": ["cc-by-sa"], "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
             "Licensed under CC BY-NC-ND 4.0.": ["cc-by-nc-nd"], "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
             "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": ["cc-by-nc-nd"],
             "Code: Apache License, Version 2.0 applies. Licensed under the Apache License, Version 2.0, texts licensed under CC BY-SA 4.0.": ["apache-2.0", "cc-by-sa"]}
    assert {t: [family for _, family, *_ in model.notices(t)] for t in texts} == texts
