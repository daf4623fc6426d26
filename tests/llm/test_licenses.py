import pyarrow as pa
import pytest

from conftest import data_dir
from eventlens.llm import licenses, words
from eventlens.llm.licenses import NOTICES, document_licenses, license_statements


def test_families_unknown_licences_and_plain_text(spark):
    plain = "The river was high and the terms of the contract were clear to any person on the bridge."
    stated = {f: f"{plain}\n  {texts[0].upper()}\n{plain}" for f, texts in NOTICES.items()}
    rows = [(i, t) for i, t in enumerate(stated.values())]
    others = [plain, None, "", "\n\n", "License", plain * 900]
    strange = ["This work is licensed under the Sunflower General Sharing License, version 7."]
    docs = spark.createDataFrame(rows + [(100 + i, t) for i, t in enumerate(others + strange)] + [(None, plain), rows[0]] + [(200, plain)] * 200, "doc_id long, text string")
    found = [(r.doc_id, r.license, [p.line for p in r.paragraphs]) for r in license_statements(docs.selectExpr("*", "1 AS license")).collect()]
    assert sorted(found[: len(rows)]) == [(i, f, [1]) for i, f in enumerate(stated)]
    assert [x[1] for x in found[len(rows) :]] == [None] * len(others) + ["unknown", None, "apache-2.0"] + [None] * 200
    assert license_statements(docs.limit(0)).count() == 0


MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_notices_wrapped_over_lines(spark):
    both = BSD + MIT[MIT.index("\nPermission") :]
    texts = [MIT, BSD, both, *("\n".join(mark + line for line in MIT.split("\n")) for mark in ("# ", " * ", "// "))]
    texts.append("This work is licensed\nunder the Sunflower General\nSharing License, version 7.")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(p.line, p.license) for p in r.paragraphs] for r in license_statements(docs).collect()}
    assert found == {0: [(4, "mit")], 1: [(0, "bsd")], 2: [(0, "bsd"), (2, "mit")], 3: [(4, "mit")], 4: [(4, "mit")], 5: [(4, "mit")], 6: [(0, "unknown")]}


def test_related_licences_and_denials(spark):
    expected = {
        "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License.": "agpl",
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd",
        "Licensed under CC BY-SA 3.0.": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-\nNonCommercial 4.0 International License.": "cc-by-nc",
        "Licensed under the Apache License, Version 1.1.": "unknown",
        "Licensed under the Mozilla Public License, Version 1.1.": "unknown",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice appears in all copies.": "isc",
        "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/": "apache-2.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "gpl",
        "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007": "agpl",
        "This project is not licensed under the MIT license.": None,
        "This project is not\nlicensed under the terms of the MIT license.": None,
        "This project is no longer released under the GPL but licensed under the terms of the MIT license.": "mit",
    }
    docs = spark.createDataFrame([*enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in license_statements(docs).collect()}
    assert {text: found[i] for i, text in enumerate(expected)} == expected


@pytest.mark.parametrize("left_out", ["agpl", "cc-by-nc-sa", "isc", "mpl-2.0"])
def test_families_that_were_never_learned_are_not_taken_for_others(monkeypatch, left_out):
    strange = NOTICES[left_out]
    monkeypatch.setattr(licenses, "NOTICES", {f: texts for f, texts in NOTICES.items() if f != left_out})
    classifier = licenses.train(["The river was high.", "The terms of the contract were clear."])
    (block,) = words.blocks(pa.array([text.replace("-", " ") for text in strange]))
    found = classifier.statements(licenses.Passages(block, classifier.grams))
    assert {family for _, family, _, _ in found} <= {len(classifier.families)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_licences_of_a_corpus(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("text")
    lines = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "Released under the MIT License.": "mit",
             "Licensed under the Apache License, Version 2.0.": "apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "gpl"}
    expected = sorted(next((f for line, f in lines.items() if line in (d.text or "")), "") for d in docs.collect())
    assert sorted(r.license or "" for r in document_licenses(spark, data_dir(scale)).collect()) == expected
