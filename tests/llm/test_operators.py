"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import bpe, decontaminate, exact_dedup, language, licenses, near_dedup, repeats, secrets
from strata.llm import token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, kept int"
ODD = [(1, None), (2, ""), (2, ""), (None, "no id"), (None, None), (3, " "), (4, "a  b\n\n c "), (5, "x" * 50_000),
       (6, "..."), (7, "same words here"), (8, "same words here"), (9, "same\twords  here")]


def docs(spark, rows):
    """``kept`` clashes with a result column on purpose."""
    return spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(spark):
    got = exact_dedup.label_duplicates(docs(spark, ODD), salts=3).collect()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = Counter(normal(t) for _, t in ODD)
    smallest = {}
    for i, t in ODD:
        smallest[normal(t)] = min(x for x in (i, smallest.get(normal(t)), 1 << 40) if x is not None)
    want = []
    for i, t in ODD:
        keep = smallest[normal(t)] if smallest[normal(t)] < 1 << 40 else None
        want.append((i, keep, groups[normal(t)], i == keep, hashlib.sha256(normal(t).encode()).hexdigest()))
    assert Counter(map(tuple, got)) == Counter(want)
    rest = exact_dedup.drop_duplicates(docs(spark, ODD))
    assert rest.columns == docs(spark, ODD).columns
    assert Counter(normal(r["text"]) for r in rest.collect()) == Counter(set(groups))


def test_repeated_bytes_match_brute_force(spark):
    shared = " ".join(prose(1, 70))
    rows = [(i, " ".join(prose(10 + i, 40)) + shared[i * 7 :] + " ".join(prose(50 + i, 20 + i))) for i in range(12)]
    rows += [(20, rows[0][1]), (21, "le " * 150), *ODD]
    strings = Counter((t or "").encode()[i : i + 200] for _, t in rows for i in range(len((t or "").encode()) - 199))
    want = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if strings[data[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", gone))))
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]), len(r["removed"]))
           for r in repeats.remove_repeats(docs(spark, rows)).collect()]
    assert Counter(got) == Counter(want)


def test_tokens_equal_the_library_and_decode(spark):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    rng = random.Random(4)
    parts = ["a", " ", "  ", "\n", " \n ", "<|endoftext|>", "é", "'s", "12", "!", "...", "中文", "İ", "🙂", "the", "\x85"]
    rows = [*ODD, *((100 + i, "".join(rng.choices(parts, k=rng.randint(1, 20)))) for i in range(500))]
    got = bpe.decode_ids(bpe.encode_texts(docs(spark, rows), path), path).collect()
    library = Tokenizer.from_file(path)
    want = [(i, tuple(library.encode(t or "", add_special_tokens=False).ids), (t or "").encode()) for i, t in rows]
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["text"])) for r in got) == Counter(want)


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    rows = [(i, t) for i, t in ODD if i not in (None, 2)] + [(50 + i, " ".join(prose(i, 30)).title() + ", É. İ,") for i in range(40)]
    token_files.write_token_files(docs(spark, rows), str(tmp_path / "files"), path)
    got = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(got, sorted(rows), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_near_copies(spark):
    base = prose(3, 300)
    edited = lambda at: " ".join(w if i not in at else "other" for i, w in enumerate(base))
    rows = [(1, edited([])), (2, edited([50])), (3, edited([200, 201])), (4, edited(range(0, 300, 4))),
            (5, " ".join(prose(9, 300)))]
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.group_near_duplicates(docs(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    assert {r["doc_id"] for r in near_dedup.drop_near_duplicates(docs(spark, rows)).collect()} == {1, 4, 5}
    assert near_dedup.group_near_duplicates(docs(spark, ODD)).count() == sum(i is not None for i, _ in ODD)


def test_edit_distance_and_leaks(spark):
    def brute(pattern, text):
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, c in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != c)))
            row = new
        return min(row)

    rng = random.Random(2)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("ab", k=rng.randint(1, n))) for n in (8, 15))
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in set(pattern)}
        found = decontaminate.match_end(masks, len(pattern), text, len(pattern))
        assert min(found[0] if found else len(pattern), len(pattern)) == brute(pattern, text)
    item = " ".join(prose(5, 30))
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    rows = [(1, "before " + item.upper() + " after"), (2, item[:50] + "x" + item[52:]), (3, item[: len(item) // 2]), *ODD[3:]]
    leaks = decontaminate.find_leaks(docs(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(1, 7), (2, 7)}


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "red cat"), (3, "首都是哪里")], "item_id long, text string")
    rows = [(1, "Q: what is  the capital of FRANCE? Paris"), (2, "what is the capital of Frence?"), (3, "a red cat."),
            (4, "bored cat, red cats"), (5, "法国的首都是哪里？"), (6, "red cats and a red cat")]
    leaks = decontaminate.find_leaks(docs(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in leaks} == {(1, 1, 0), (3, 2, 0), (5, 3, 0), (6, 2, 0)}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs(spark, rows), items).collect()} == {2, 4}


def test_languages_on_unseen_words():
    rows = {" und ": 0, " the ": 1, "ung": 0, "ing": 1}
    model = language.LanguageModel(["de", "en"], rows, np.array([[-2.0, -9], [-9, -2], [-3, -9], [-9, -3]])[[0, 1, 2, 3]])
    names, scores = model.predict(pa.array(["und Zeitung", "the thing", "", "123 !", "Lesung"]))
    assert names == ["de", "en", "und", "und", "de"] and scores[2] == 0 and scores[0] > 0.9


def test_language_counts_match_brute_force(spark):
    texts = [("de", "a bcd, bcd!"), ("en", "Bcd " + "xy" * 45), ("en", "é"), ("de", "1 2")]
    want = Counter()
    for lang, text in texts:
        for run in re.findall(r"[^\W\d_]+", text.lower()):
            for word in (run[i : i + language.LONGEST_WORD] for i in range(0, len(run), language.LONGEST_WORD)):
                want[lang, 0, f" {word} "] += 1
                for n in range(1, language.LONGEST_GRAM + 1):
                    for i in range(len(word) + 3 - n):
                        want[lang, n, f"_{word}_"[i : i + n]] += 1
    got = language.count_parts(spark.createDataFrame(texts, "lang string, text string")).collect()
    assert {(r["lang"], r["kind"], r["part"]): r["n"] for r in got} == dict(want)


def test_languages_of_new_texts_with_and_without_spaces(spark):
    # Invented texts: random letters of three scripts, and one language that shares its letters with another.
    rng = random.Random(6)
    letters = {"zh": "的一是不了人我在有他这为之大来以个中上们", "th": "กขคงจชซญดตถทนบปผพฟมยรลวสห", "en": "etaoinshrdlu", "xx": "etaoinzqwxyj"}
    gap = {"zh": "", "th": "", "en": " ", "xx": " "}
    made = lambda lang: gap[lang].join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(60))
    table = spark.createDataFrame([(i, made(lang), lang) for i, lang in enumerate(list(letters) * 40)], "doc_id int, text string, lang string")
    model = language.fit(table.where("doc_id < 120"))
    got = language.identify(table.where("doc_id >= 120"), model).join(table, "doc_id").collect()
    assert len(got) == 40 and all(r["lang_pred"] == r["lang"] for r in got)


def test_toxic_misspellings():
    texts, labels = [], []
    for i in range(300):
        words, toxic = prose(i, 40), i % 2
        texts.append(words + ["zzqrot" + random.Random(i).choice(["a", "b", "ci"])] * toxic)
        labels.append(toxic)
    model = toxicity.train(texts, np.array(labels), 4, 50, 0.2, 1e-3, 7)
    clean = " ".join(prose(999, 40))
    bad, good, empty = model.score(pa.array([clean + " zzqrotu", clean, ""]))
    assert bad > 0.5 > good and 0 <= empty <= 1


def test_license_wording(spark):
    rows = [(1, "text.\nLicensed under the Apache License, Version 2.0."), (2, "Licensed under CC BY-NC 4.0\nmore"),
            (3, "my licence to drive"), *ODD]
    found = licenses.find_licenses(docs(spark, rows)).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "Apache-2.0"), (2, "CC-BY-NC-4.0")}


def test_license_notices_in_running_text(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0. Logo: licensed under CC BY 4.0, all rights reserved"),
            (2, "All code here is released under the MIT License."), (3, "Licensed under CC BY 4.0\n" * 3)]
    found = licenses.find_licenses(docs(spark, rows)).collect()
    assert Counter((r["doc_id"], r["license"], r["start"]) for r in found) == Counter([
        (1, "Apache-2.0", 0), (1, "CC-BY-4.0", 54), (1, "LicenseRef-all-rights-reserved", 80), (2, "MIT", 17),
        *((3, "CC-BY-4.0", 25 * i) for i in range(3))])


def test_license_notices_in_capitals():
    matcher = licenses.standard_matcher()
    for text, name in (("ALL RIGHTS RESERVED.", "LicenseRef-all-rights-reserved"), ("RELEASED UNDER THE MIT LICENSE.", "MIT"),
                       ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0", "Apache-2.0")):
        [(found, start, saved, changed)] = matcher.notices(text)
        assert (found, start, changed) == (name, 0, []) and saved > 0


def test_license_names():
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
              "Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.")
    bsd = licenses.notices.BSD_CONDITIONS.replace(": R", ":\n1. R").replace(". R", ".\n2. R")
    matcher = licenses.standard_matcher()
    for text, name in (
        (header.format("", 3), "GPL-3.0-or-later"), (header.format("Lesser ", "2.1"), "LGPL-2.1-or-later"),
        (header.format("Affero ", 3), "AGPL-3.0-or-later"),
        ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0-only"),
        ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0-only"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
        ("This work is licensed under the GNU General Public License, version 2 or later", "GPL-2.0-or-later"),
        (bsd + licenses.notices.AS_IS, "BSD-2-Clause"), ("Logo released under CC BY 4.0, see below", "CC-BY-4.0"),
        (bsd + "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote "
         "products derived from this software without specific prior written permission. " + licenses.notices.AS_IS,
         "BSD-3-Clause"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only"),
    ):
        assert [found[0] for found in matcher.notices(text)] == [name], text
    assert matcher.notices("This work is licensed under the European Public License, version 2") == []


def test_license_notices_in_everyday_wordings():
    matcher = licenses.standard_matcher()
    for text, names in (
        ("Distributed under the terms of the MIT license", ["MIT"]), ("This project is MIT licensed.", ["MIT"]),
        ("License: MIT", ["MIT"]), ("## License\n\nMIT", ["MIT"]), ("It is licensed under MIT.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license", ["Apache-2.0", "MIT"]),
        ("dual-licensed under MIT/Apache-2.0", ["MIT", "Apache-2.0"]), ("license = \"BSD-3-Clause\"", ["BSD-3-Clause"]),
        ("You may use it under the GPL, version 2 or later.", ["GPL-2.0-or-later"]), ("released under the GPL", ["LicenseRef-GPL"]),
        ("Available under the Apache 2.0 licence", ["Apache-2.0"]), ("GPLv3 licensed code", ["GPL-3.0-only"]),
        # Texts that mention a license without granting it.
        ("We compared the MIT license with the Apache License, Version 2.0.", []), ("The MIT license is short.", []),
        ("They studied under MIT professors and lost a license.", []), ("my driving licence, version 2", []),
        ("Is the GPL version 3 a free license?", []),
    ):
        assert [found[0] for found in matcher.notices(text)] == names, text
        assert [found[0] for found in matcher.notices("zo ma ri. " * 400 + text + "\n" + "ka lu. " * 400)] == names, text


def test_secret_scan(spark):
    rng = random.Random(1)
    rows = [(i, f"the word password={rng.getrandbits(80):020x} is here") for i in range(60)]
    rows += [(100 + i, f"call or write to {rng.randrange(10**15, 10**16)} about it") for i in range(60)]
    table = docs(spark, rows + ODD)
    words = secrets.common_words(table)
    model = secrets.fit(secrets.label_by_format(secrets.candidates(table)), words)
    assert {r["doc_id"] for r in secrets.find_secrets(table, model, words).collect()} == set(range(60))


def test_rare_secrets_train_the_forest(spark):
    # Invented credentials and numbers, made up for this test.
    rng = random.Random(5)
    rows = [(i, f"write to {rng.randrange(10**15, 10**16)} about it") for i in range(2_000)]
    rows += [(5_000 + i, f"the word password={rng.getrandbits(80):020x} is here") for i in range(3)]
    found = secrets.candidates(docs(spark, rows))
    model = secrets.fit(secrets.label_by_format(found), [], max_rows=40)
    assert {r["doc_id"] for r in secrets.judge(found, model, []).collect()} == {5_000, 5_001, 5_002}
    assert {r["doc_id"] for r in secrets.judge(found, None, []).collect()} == {5_000, 5_001, 5_002}


def test_short_secrets_and_passphrases(spark):
    # Invented credentials, made up for this test.
    rng = random.Random(2)
    made = lambda: "".join(rng.choices("abcXYZ&!", k=6)) + str(rng.randrange(1000, 9999))
    rows = [(i, f'then password = "{made()}" is set') for i in range(60)]
    rows += [(100 + i, f"the key {word} was about {word}") for i, word in enumerate(prose(3, 60))]
    rows += [(200, 'password = "Tr0ub4dor&3"'), (201, 'the passphrase: "correct horse battery staple" here')]
    table = docs(spark, rows)
    found = {(r["doc_id"], r["finding"]) for r in secrets.candidates(table).where("doc_id >= 200").collect()}
    assert found == {(200, '"Tr0ub4dor&3"'), (201, '"correct horse battery staple"')}
    model = secrets.fit(secrets.label_by_format(secrets.candidates(table)), [])
    assert {r["doc_id"] for r in secrets.find_secrets(table, model, []).collect()} == {*range(60), 200, 201}


def test_false_alarms_and_secrets_labelled_by_hand(spark):
    # Invented values and credentials, made up for this test; none of these sentences is used in training.
    rng = random.Random(12)
    made = lambda digits: f"{rng.getrandbits(4 * digits):0{digits}x}"
    uuid = lambda: "-".join(map(made, (8, 4, 4, 4, 12)))
    public = [f"This was broken since commit {made(40)} of last week", f"Reverts revision {made(40)}.", f"md5 checksum {made(32)} of the image",
              f"The session with request id {uuid()} timed out", f"uuid {uuid()} was seen twice", f"sha256 hash: {made(64)}",
              f"compare the digest {made(64)} first", "the password must be changed", "call 0049 30 1234567890123456 now"]
    private = [f"well, the token is {made(40)} since monday", f"my api key is {made(32)}", f"log in with password {made(20)} please",
               f"Authorization: Bearer {made(40)}", f"export API_TOKEN={made(40)}", f"client secret: {uuid()}",
               'password = "Tr0ub4dor&3"', f"secret key {made(64)} leaked"]
    corpus = [(i, f"the word password={made(20)} is here") for i in range(1_000, 1_040)]
    corpus += [(i, f"write to {rng.randrange(10**15, 10**16)} about it") for i in range(2_000, 2_040)]
    table = docs(spark, corpus + list(enumerate(public)) + list(enumerate(private, 100)))
    words = secrets.common_words(table)
    found = secrets.candidates(table)
    model = secrets.fit(secrets.label_by_format(found.where("doc_id >= 1000")), words, secrets.typical_findings(spark))
    got = {r["doc_id"] for r in secrets.judge(found, model, words).where("doc_id < 1000").collect()}
    assert got == set(range(100, 100 + len(private)))


@pytest.mark.parametrize("run", [
    exact_dedup.label_duplicates, near_dedup.group_near_duplicates, repeats.remove_repeats, licenses.find_licenses,
    secrets.candidates, lambda d: language.identify(d, language.fit(d)),
    lambda d: bpe.encode_texts(d, tokenizer("byte_bpe_50k.json")),
])
def test_empty_tables(spark, run):
    assert run(docs(spark, [])).count() == 0


def test_parities_bound_the_difference():
    rng = np.random.default_rng(3)
    for size in (1, 50, 2_000):
        texts = [rng.choice(3 * size, size, replace=False).astype(np.uint32) * np.uint32(2654435761) for _ in range(2)]
        rows = near_dedup.parities(np.concatenate(texts), np.repeat([0, 1], size), 2).reshape(2, -1).view(np.uint64)
        apart = int(np.bitwise_count(rows[0] ^ rows[1]).sum())
        assert apart <= len(np.setxor1d(*texts))
    assert not near_dedup.parities(np.repeat(texts[0], 2), np.zeros(4_000, np.int64), 1).any()


def test_ties_are_near_copies(spark):
    ties = spark.range(1, 1_000).selectExpr("4 * id AS common", "9 * id AS total")
    assert ties.where(near_dedup.enough_shared(ties["common"], ties["total"], 0.8)).count() == 999
    short = ties.where(near_dedup.enough_shared(ties["common"] - 1, ties["total"], 0.8))
    assert short.count() == 0


def test_near_copies_of_a_text_that_is_gone(spark):
    """Many edited copies that are mostly too far apart: every link that brute force finds is there."""
    base, rng, rows = prose(4, 260), random.Random(8), []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(0, 260, 5), rng.choice([1, 2, 5, 6])):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(256)} for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.group_near_duplicates(docs(spark, rows)).collect()}
    assert got == root
