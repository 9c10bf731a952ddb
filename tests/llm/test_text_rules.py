"""Quality rules, the graded classifier, licences, vectors and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm import graded_quality, licenses, line_quality, nearest_vectors
from tests.llm.conftest import SCHEMA, prose


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    inside = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_text_statistics_and_base_rules(spark, table, odd_texts):
    rng = random.Random(5)
    texts = odd_texts + [(20 + i, " ".join(rng.choices("a b c d e f\n ##".split(" "), k=rng.randint(0, 300)))) for i in range(60)]
    texts += [(90, "a b c " * 40), (91, prose(3, 200) + "\n" + prose(3, 200)), (92, "\n".join(["one two"] * 5))]
    rows = line_quality.apply_line_rules(table(texts)).collect()
    found = sorted((r["doc_id"] or 0, r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows)
    assert found == sorted((i or 0, *statistics(t)) for i, t in texts)
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in rows)


def test_documents_made_of_a_hosts_common_lines_go(spark, table):
    menu = prose(9, 60)
    texts = {i: menu + "\n" + prose(i, 12 if i % 2 else 120) for i in range(100, 130)}
    rows = line_quality.apply_line_rules(table(texts)).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {i: i % 2 == 0 for i in texts}
    assert {r["boilerplate_words"] for r in rows} == {60}
    copies = line_quality.apply_line_rules(table({i: prose(4, 80) for i in range(40)})).collect()
    assert all(r["kept"] for r in copies)
    few = table({i: menu for i in range(1)}).unionByName(table({i: menu + str(i) for i in range(10, 25)}, source="b"))
    assert all(r["kept"] for r in line_quality.apply_line_rules(few).collect())
    assert line_quality.apply_line_rules(table({})).count() == 0


def test_common_lines_with_numbers_count_in_full_and_leave_the_text(spark, table):
    menu = "\n".join(f"2024 10 12 08 15 {i} Home {word}" for i, word in enumerate(prose(9, 12).split()))
    texts = {i: f"{menu}\n\n{prose(i, 60 if i % 2 else 120)}" for i in range(100, 130)}
    rows = line_quality.apply_line_rules(table([*texts.items(), (100, texts[100])])).collect()
    assert len(rows) == 31 and {r["boilerplate_words"] for r in rows} == {96}
    assert {r["doc_id"]: r["kept"] for r in rows} == {i: i % 2 == 0 for i in texts}
    assert {r["doc_id"]: r["text"] for r in rows} == {i: text[len(menu) + 1 :] for i, text in texts.items()}


def graded_text(rng: random.Random, grade: int) -> str:
    # Made up for the test: each flaw shows as odd words in the text.
    words = prose(rng.randint(0, 10**9), 60).split()
    flaws = [x for x, has in (("grmbl", grade < 2), ("%%%", grade < 1)) if has]
    for flaw in flaws:
        for _ in range(8):
            words[rng.randrange(len(words))] = flaw
    return " ".join(words)


def test_classifier_on_held_out_documents(spark, table, odd_texts):
    rng = random.Random(11)
    grades = {i: rng.choice((0, 1, 2, 2)) for i in range(600)}
    docs = table({i: graded_text(rng, g) for i, g in grades.items()}).cache()
    ratings = spark.createDataFrame([(i, g) for i, g in grades.items() if i < 400] + [(None, 1), (1, None), (2, 9)], "doc_id long, grade int")
    model = graded_quality.fit_graded_model(docs, ratings, top=2)
    assert model.thresholds[0] < model.thresholds[1]
    rows = {r["doc_id"]: r for r in graded_quality.grade_documents(spark, docs.where("doc_id >= 400"), model).collect()}
    assert np.mean([rows[i]["kept"] == (grades[i] == 2) for i in rows]) > 0.95
    assert np.mean([round(rows[i]["expected_grade"]) == grades[i] for i in rows]) > 0.9
    odd = graded_quality.grade_documents(spark, table(odd_texts), model).collect()
    assert len(odd) == len(odd_texts) and not any(r["kept"] for r in odd if r["doc_id"] in (1, 2, 3))


def test_model_without_ratings_still_grades(spark, table):
    model = graded_quality.fit_graded_model(table({}), spark.createDataFrame([], "doc_id long, grade int"), top=2)
    assert graded_quality.grade_documents(spark, table({1: "a b"}), model).count() == 1


def test_license_notices_texts_and_near_misses(table, odd_texts):
    full = dict((n, t) for n, t in licenses.TEMPLATES if len(t) > 200)
    texts = {
        1: "intro here\nReleased under the MIT License.\nmore text",
        2: "words\n\n" + full["ISC"].replace(" and ", "\nand ") + "\n\nother words",
        3: "The MIT campus released a license to park.",
        4: full["BSD-2-Clause"].upper(),
        5: "licensed under the GNU general public license, version 3",
    }
    rows = licenses.find_licenses(table(texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in rows) == [(1, 1, "MIT"), (2, 2, "ISC"), (4, 0, "BSD-2-Clause"), (5, 0, "GPL-3.0")]
    assert licenses.find_licenses(table(odd_texts)).count() == 0


def test_licenses_inside_longer_lines_and_across_paragraphs(table):
    # The holder is made up for the test.
    bsd = """Copyright (c) 2020, Acme Ltd.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    texts = {
        1: "This project is licensed under the MIT License.",
        2: "Copyright 2020 Acme Ltd. All rights reserved.",
        3: bsd,
        4: "some words\nThe code is licensed under\nthe MIT License. The site: all rights reserved. More words",
        5: "Licensed under CC BY-NC-SA 4.0.",
        6: " ".join(["Acme: all rights reserved."] * 3),
    }
    rows = licenses.find_licenses(table(texts)).collect()
    found = sorted((r["doc_id"], r["line"], r["n_lines"], r["license"]) for r in rows)
    reserved = "all-rights-reserved"
    assert found == [(1, 0, 1, "MIT"), (2, 0, 1, reserved), (3, 2, 9, "BSD-2-Clause"), (4, 1, 2, "MIT"), (4, 2, 1, reserved), (5, 0, 1, "CC-BY-NC-SA-4.0"), *[(6, 0, 1, reserved)] * 3]


def test_relatives_of_a_license_get_their_own_name(table):
    gnu = """This {0} is free software; you can redistribute it and/or
modify it under the terms of the GNU {1} Public License
as published by the Free Software Foundation; either version {2}
of the License, or (at your option) any later version.

This {0} is distributed in the hope that it will be useful."""
    bsd = dict(licenses.TEMPLATES)["BSD-3-Clause"].replace("the copyright holder", "Acme Ltd.")  # made up for the test
    after = " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    texts = {
        "GPL-2.0-or-later": gnu.format("program", "General", "2"),
        "GPL-3.0-or-later": gnu.format("program", "General", "3"),
        "LGPL-2.1-or-later": gnu.format("library", "Lesser General", "2.1"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero General", "3"),
        "CC-BY-ND-4.0": "The photographs are licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "BSD-3-Clause": "Acme tools\n\n" + bsd.replace(": Redis", ":\n\nRedis").replace(". Neither", ".\n\nNeither") + after,
        "BSD-2-Clause": "Acme tools\n\n" + bsd[: bsd.index(" Neither")] + after,
    }
    rows = licenses.find_licenses(table(dict(enumerate(texts.values())))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == list(enumerate(texts))


def test_license_search_equals_comparing_with_every_template(table):
    rng = random.Random(2)
    pool = [t.split() for _, t in licenses.TEMPLATES]
    texts = {i: " ".join(w for w in rng.choice(pool) if rng.random() > 0.05) for i in range(200)}

    def pairs(text):
        return licenses.word_pairs(licenses.WORD.findall(text.lower()))

    wanted = {}
    for i, text in texts.items():
        own = pairs(text)
        scores = [(-2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), n) for n, t in licenses.TEMPLATES if own]
        if scores and min(scores)[0] <= -0.8:
            wanted[i] = (min(scores)[1], round(-min(scores)[0], 9))

    def inside(text):
        """Licences that some passage matches which begins and ends with pairs of the template."""
        words, names = licenses.WORD.findall(text.lower()), set()
        for name, t in licenses.TEMPLATES:
            known, length = pairs(t), len(licenses.WORD.findall(t.lower()))
            ends = [k for k, pair in enumerate(zip(words, words[1:])) if pair in known]
            for first in ends:
                for last in ends:
                    n = last + 2 - first
                    if last >= first and 100 * n >= 80 * length and 80 * n <= 100 * length:
                        own = licenses.word_pairs(words[first : last + 2])
                        if 200 * len(own & known) >= 80 * (len(own) + len(known)):
                            names.add(name)
        return names

    found = {r["doc_id"]: (r["license"], round(r["dice"], 9)) for r in licenses.find_licenses(table(texts)).collect()}
    assert {i: found.get(i) for i in wanted} == wanted
    for i in texts.keys() - wanted.keys():
        names = inside(texts[i])
        assert found[i][0] in names if i in found else not names


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.7).astype(np.float32).tolist()) for i in range(3000)]
    rows += [(10_000 + i, rows[50][1]) for i in range(40)]  # copies of a query
    odd = [(20_000, None), (20_050, [0.0] * 16), (20_100, [float("nan")] * 16), (20_150, [None] * 16), (20_200, []), (None, rows[1][1]), (20_250, [float("inf")] * 16)]
    return rows, odd


def test_nearest_vectors_recall_scores_and_ties(spark, vectors):
    rows, odd = vectors
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest_vectors(spark, df, block=100).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert set(found) == {i for i, _ in rows if i % 50 == 0}
    hits = 0
    for query, answers in found.items():
        scores = matrix @ matrix[ids == query][0]
        assert sorted(answers) == [1, 2, 3, 4, 5]
        best = sorted(((-round(s, 9), i) for s, i in zip(scores, ids) if i != query))[:5]
        hits += len({i for _, i in best} & {i for i, _ in answers.values()})
        assert all(abs(s - scores[ids == i][0]) < 1e-9 for i, s in answers.values())
    assert hits / 5 / len(found) >= 0.9
    assert [i for i, _ in (found[50][k] for k in range(1, 6))] == [10_000, 10_001, 10_002, 10_003, 10_004]


def test_nearest_vectors_of_tiny_tables(spark):
    kind = "vec_id long, embedding array<float>"
    assert nearest_vectors.nearest_vectors(spark, spark.createDataFrame([], kind)).count() == 0
    three = spark.createDataFrame([(50, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], kind)
    assert [r["vec_id"] for r in nearest_vectors.nearest_vectors(spark, three, probes=4).orderBy("rank").collect()] == [2, 1]


def test_queries_with_few_candidates_are_compared_with_all_vectors(spark):
    rng = np.random.default_rng(7)
    kind = "vec_id long, embedding array<double>"
    few = {50 * i: rng.normal(size=64) for i in range(10)}
    centre = rng.normal(size=64)
    lonely = {i: centre + 0.02 * rng.normal(size=64) for i in range(1, 49)} | {50 * i: rng.normal(size=64) for i in range(1, 4)}
    for vectors in (few, dict(list(few.items())[:4]), lonely):
        unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
        df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], kind)
        found = {}
        for r in nearest_vectors.nearest_vectors(spark, df, block=7, probes=2).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["vec_id"])
        wanted = {q: sorted((i for i in unit if i != q), key=lambda i: -(unit[q] @ unit[i]))[:5] for q in unit if q % 50 == 0}
        assert {q: len(x) for q, x in found.items()} == {q: len(x) for q, x in wanted.items()}
        if vectors is not lonely:
            assert found == wanted


def test_pipeline_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    grades = {i: 2 if i % 4 else 1 for i in range(300)}
    texts = {i: graded_text(rng, g) for i, g in grades.items()}
    texts |= {1000: texts[1], 1001: texts[2] + " extra", 1002: None, 1003: ""}
    rows = [(i, t, "en", "a", len(t or ""), "own") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA + ", deleted string")  # a column named like one used inside
    labels = [(i, 1, int(g < 2)) for i, g in grades.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns[-1] == "deleted"
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = {i for i, g in grades.items() if g == 2}
    assert len(clean & set(left)) >= 0.95 * len(clean) and len(set(left) - clean) <= 5
    assert not {1000, 1002, 1003} & set(left)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(left)


def test_pipeline_stages_keep_documents_with_missing_and_repeated_ids(spark, tmp_path):
    import corpus_pipeline

    rows = [(None, prose(1, 80)), (None, prose(2, 80)), (7, prose(3, 80)), (7, prose(4, 80)), (8, prose(5, 80)), (None, prose(5, 80))]
    docs = spark.createDataFrame([(i, t, "en", f"source {n}", len(t)) for n, (i, t) in enumerate(rows)], SCHEMA)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        left = stage(spark, docs, str(tmp_path)).collect()
        assert sorted((r["source"], r["doc_id"], r["text"]) for r in left) == [(f"source {n}", i, t) for n, (i, t) in enumerate(rows[:5])]
