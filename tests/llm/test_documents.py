"""The document operators against plain versions of what they compute, with odd rows among the input."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from boxline.llm import exact_dedup, language, license_texts, licenses, line_dedup, mixing, packing, simhash
from boxline.llm.components import connected_components

# Made-up texts: prose, copies, near copies, odd white space, and nothing at all.
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(1, 8))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


LONG = prose(30_000)
BASE = prose(400)
TEXTS = [BASE, BASE, BASE.replace(" ", "  \t", 5), BASE + " x", BASE.upper(), None, None, "", " \n ", "a", "a b", "é ü",
         LONG, LONG, "<|endoftext|> and 　 ünï 12345", *[prose(RNG.randint(1, 300)) for _ in range(40)]]
SCHEMA = "doc_id long, text string, lang string, source string, count long, place string, bits int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 4}" if i % 5 else None, None, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lowest_reachable(n: int, links) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(k, k + 1) for k in range(60, 99)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    label = lowest_reachable(100, links)
    assert found == {k: label[k] for a, b in links if a != b for k in (a, b)}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs):
    prints = [plain_fingerprint(t) for t in TEXTS]
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    rows = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert [rows[i].fingerprint for i in range(len(TEXTS))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(TEXTS))] == lowest_reachable(len(TEXTS), links)


def test_one_row_of_each_group_stays(spark):
    alone, twice, mixed = (prose(60) for _ in range(3))
    rows = [(None, alone, 0), (None, twice, 1), (None, twice, 1), (None, mixed, 2), (7, mixed, 3), (5, mixed.upper(), 4), (5, prose(60), 5), (8, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.n for r in kept.collect()) == [0, 1, 4, 5, 6]


def test_linked_fingerprints_lose_no_link(spark):
    rng = random.Random(1)
    prints = list({rng.getrandbits(64) for _ in range(150)})
    for p in prints[:100]:
        for _ in range(2):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << bit
            prints.append(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    bits = spark.createDataFrame([(s,) for s in signed], "bits long")
    found = connected_components(simhash.linked_fingerprints(bits, 3))
    place = {s: i for i, s in enumerate(sorted(set(signed)))}
    order = sorted(place)
    links = [(place[a], place[b]) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    label = lowest_reachable(len(order), links)
    assert {r.node: r.component for r in found.collect()} == {order[k]: order[label[k]] for a, b in links if a != b for k in (a, b)}


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    rows = exact_dedup.exact_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected


def test_repeated_passages_go_from_later_documents(spark):
    line = lambda: prose(12)
    passage = "\n".join(line() for _ in range(30))
    texts = [f"{line()}\n{passage}\n{line()}", f"{line()}\n{line()}\n{passage}", None, "", f"{line()}\n{line()}", passage.split("\n")[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert [rows[k] for k in (0, 2, 3, 4, 5)] == [texts[k] for k in (0, 2, 3, 4, 5)]
    kept, whole = rows[1].split("\n"), texts[1].split("\n")
    assert kept[:2] == whole[:2] and len(kept) < 12
    assert all(k in whole for k in kept)


def test_every_repeated_run_of_lines_goes(spark):
    rng = random.Random(6)
    texts = ["\n".join(rng.choice(WORDS[:25]) for _ in range(rng.randint(1, 9))) for _ in range(120)]
    texts += ["same\nsame\nsame", "new\nsame\nsame\nother", "one\ntwo", "zero\none\ntwo\nthree", "two\nthree\none"]
    first, expected = {}, []
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            d, k = first.setdefault(pair, (doc, i))
            if d < doc or i > k + 1:
                gone |= {i, i + 1}
        expected.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    assert expected[-5:] == ["same\nsame\nsame", "new\nother", "one\ntwo", "zero\nthree", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()} == dict(enumerate(expected))


def test_blank_lines_in_repeated_runs_of_lines(spark):
    texts = ["a\n\n\n\n\nb\nc", "x\na\n\n\n\n\nb\nc", "\n\n\n", "d\n\n\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert rows == {0: texts[0], 1: "x\n\n", 2: texts[2], 3: texts[3]}


def test_lines_that_share_an_id_are_told_apart(spark, monkeypatch):
    whole = line_dedup.line_id
    weak = lambda line, seed: whole(F.length(line) if seed == 0 else line, seed)
    monkeypatch.setattr(line_dedup, "line_id", weak)
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "six\nten"), (3, "one\ntwo")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()} == {1: "one\ntwo", 2: "six\nten", 3: ""}


def test_stages_keep_columns_of_any_name(spark):
    names = ["dropped", "own_id", "own_key", "language", "a.b", "row", "text_key", "gone"]
    rows = [(i, f"{prose(50)}\n{prose(9)}\n{BASE}", "en", f"s{i % 2}", 0, *[f"{n}{i}" for n in names]) for i in range(30)]
    rows += [rows[4], (None, None, None, None, None, *[None] * len(names)), (31, "", "en", "s0", 0, *names)]
    kinds = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *[f"`{n}` string" for n in names]]
    for table in (spark.createDataFrame(rows, ", ".join(kinds)), spark.createDataFrame([], ", ".join(kinds))):
        docs = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = spark.createDataFrame(stage(spark, docs, "").collect(), table.schema)
            assert docs.columns == table.columns, name
            for r in docs.filter("doc_id < 30").collect():
                assert list(r)[5:] == [f"{n}{r.doc_id}" for n in names], name
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("unit", [" ", "\n", "a"])
def test_very_long_runs_of_one_character_are_tokenised(unit):
    folder = os.environ["TOKENIZER_DIR"]
    text = "some words " + unit * 2_000_000 + "x"
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, folder).tolist() == [*expected, 1]


def test_source_targets():
    assert mixing.source_targets([("b", 100), ("a", 100), (None, 100)], (5, 2, 1), 3) == {"a": 187.5, "b": 75.0, None: 37.5}
    assert mixing.source_targets([("a", 10), ("b", 100), ("c", 100)], (5, 2, 1), 3) == {"a": 30, "b": 120.0, "c": 60.0}
    assert mixing.source_targets([], (5, 2, 1), 3) == {}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(RNG.randint(0, 60)), ["a", "b", "c", None][i % 4]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).select("doc.*", "size", "target", "source_size", "copies").toPandas()
    assert (plan["size"] == [len((t or "").split()) for t in plan["text"]]).all()
    assert plan["copies"].between(0, 3).all()
    plan["taken"] = plan["copies"] * plan["size"]
    sums = plan.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 60).all()
    again = mixing.mix_plan(docs.repartition(7)).select("doc.doc_id", "copies").toPandas()
    assert again.sort_values("doc_id")["copies"].tolist() == plan.sort_values("doc_id")["copies"].tolist()
    assert mixing.mix(docs).count() == plan["copies"].sum()


def test_heavier_documents_are_taken_more(spark):
    docs = spark.createDataFrame([(i, "a b c", "ab"[i % 2], float(i % 4 // 2 * 4 + 1)) for i in range(4000)], "doc_id long, text string, source string, w double")
    plan = mixing.mix_plan(docs, weight_col="w").filter("doc.source = 'b'").groupBy("doc.w").avg("copies").collect()
    copies = {r.w: r["avg(copies)"] for r in plan}
    assert copies[5.0] > 3 * copies[1.0] > 0


def test_packing_keeps_every_id(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]
    rows = packing.pack(docs, length=256).toPandas()
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids[doc_id])
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[doc_id][s : s + n].tobytes()) for s, n in zip(own["start"], own["length"])]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256
    assert set(rows["sequence_id"]) == set(range(rows["sequence_id"].nunique()))


def test_long_texts_are_tokenised_as_a_whole(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    whole = packing.token_ids(LONG + TEXTS[14], folder)
    monkeypatch.setattr(packing, "PART", 50)
    assert packing.token_ids(LONG + TEXTS[14], folder).tolist() == whole.tolist()


def test_languages_of_held_out_texts(spark):
    # Two made-up languages over different syllables.
    speak = lambda parts, n: " ".join("".join(RNG.choice(parts) for _ in range(3)) for _ in range(n))
    tongues = {"aa": ["ka", "to", "mi", "ne"], "bb": ["kra", "sto", "mil", "en"]}
    rows = [(i, speak(tongues[lang], RNG.randint(5, 80)), lang) for i in range(400) for lang in tongues]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 !", "aa"), (903, "кот дома спит на окне весь день", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.learn_languages(docs.filter("doc_id % 5 != 0"))
    found = language.identify_languages(docs, models).select("doc_id", "lang", "language.*").toPandas()
    tried = found[(found.doc_id % 5 == 0) & (found.doc_id < 900)]
    assert (tried.lang == tried.lang_pred).mean() > 0.98 and not tried.rejected.any()
    assert found.score.between(0, 1).all()
    odd = found[found.doc_id >= 900].set_index("doc_id")
    assert (odd.lang_pred[[900, 901, 902]] == "und").all() and odd.rejected.all()


@pytest.mark.parametrize("rows", [[], [(1, "some words", None), (2, "12 !", None), (3, None, "aa"), (None, "ab", None)]])
def test_languages_without_labelled_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.learn_languages(docs)).select("language.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0, t in ("12 !", None)) for _, t, _ in rows]
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert [tuple(r) for r in kept] == [r for r in rows if r[1] not in ("12 !", None)]


def test_license_notices(spark):
    mit = dict(licenses.NOTICES[2:3])["MIT"]
    changed = mit.replace("free of charge", "at no charge").replace("without limitation", "without any limitation")
    texts = [f"{prose(50)}\nReleased under the MIT licence.\n{prose(9)}", changed + " " + prose(20), f"Licensed under CC BY-NC 4.0. {prose(3)} Licensed under CC BY-NC 4.0.",
             "under the License of this", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.doc_id, r.license, r.coverage) for r in licenses.license_notices(docs).orderBy("doc_id", "first_word").collect()]
    assert found[0] == (0, "MIT", 0.8)
    assert found[1][:2] == (1, "MIT") and 0.9 < found[1][2] < 1
    assert found[2:] == [(2, "CC-BY-NC-4.0", 1.0)] * 2


@pytest.mark.parametrize("between", [0, 1, 5, 12, 19, 40])
def test_neighbouring_notices_are_told_apart(between):
    mit = dict(licenses.NOTICES[2:3])["MIT"]
    text = " ".join([prose(30), mit, prose(between), mit, prose(between), mit, prose(30)])
    size = len(licenses.words_of(mit))
    found = licenses.Scanner(licenses.NOTICES, licenses.COVERAGE).scan(text)
    assert found == [("MIT", 1.0, at, at + size - 1) for at in (30 + k * (size + between) for k in range(3))]


@pytest.mark.parametrize("text, name", [
    ("Licensed under the BSD License.", "BSD"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Licensed under the Foo License.", None),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    (license_texts.BSD_START + license_texts.BSD_TWO, "BSD-2-Clause"),
    (license_texts.BSD_START + license_texts.BSD_TWO + license_texts.BSD_NAMES, "BSD-3-Clause"),
])
def test_deciding_words_name_the_license(text, name):
    text = re.sub("[{}]", "", text)
    found = licenses.Scanner(licenses.NOTICES, licenses.COVERAGE).scan(f"{prose(9)} {text} {prose(9)}")
    assert [x[0] for x in found] == ([name] if name else [])


OPERATORS = {
    "simhash": simhash.simhash_groups,
    "exact": exact_dedup.exact_groups,
    "lines": line_dedup.drop_repeated_passages,
    "mix": mixing.mix,
    "pack": packing.pack,
    "licenses": licenses.license_notices,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_null_ids_repeated_rows_and_no_rows(spark, name):
    rows = [(None, BASE, None, None, None, None, None), (1, BASE, "en", "s", 1, "x", 1), (1, BASE, "en", "s", 1, "x", 1), (2, None, None, "s", 2, None, 2)]
    result = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()
    if name not in ("mix", "licenses"):
        assert len(result) == len(rows)
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
