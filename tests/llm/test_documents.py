"""Operators on documents, against plain computations over small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from meteolake.llm import bpe, decontamination, jaccard, line_dedup, passages, pitman_yor, quality, token_files, units

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line int, n int, doc string"


def rows(spark, texts):
    """Documents with columns whose names the operators use inside."""
    data = [(k, t, "en", "s", len(t or ""), 1, 2, "x") for k, t in texts]
    return spark.createDataFrame(data, SCHEMA)


def prose(seed, n):
    """Made-up words, all different from those of other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "word"), (5, "Ünï ’s  漢字 👍!\n\n  x"), (6, "a " * 3000), (7, "word"), (7, "word")]


@pytest.fixture(scope="module")
def vocabularies():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "byte_bpe_multi_50k.tiktoken").read_text()


def random_texts(n=4000):
    rng = random.Random(4)
    letters = " \n\t  \x1c\xa0\x85abé’1漢👍!ţthe"
    return ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(n)] + [t or "" for _, t in ODD]


def test_transducer_gives_the_merges_of_the_library_and_decodes(vocabularies):
    ranks = bpe.read_ranks(vocabularies[1])
    codec = bpe.BytePairCodec(ranks)
    library = tiktoken.Encoding("own", pat_str=units.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in random_texts():
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join(codec.decode(ids, chunk=1)) == text


def test_encoded_documents_keep_every_row(spark, vocabularies):
    found = bpe.encode_documents(rows(spark, ODD), vocabularies[1]).collect()
    assert len(found) == len(ODD)
    texts = dict(ODD)
    for row in found:
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(row.ids).hexdigest() and len(row.ids) == 4 * row.n_tokens


def test_words_encoded_together_have_the_ids_of_the_library(vocabularies):
    library = Tokenizer.from_str(vocabularies[0])
    library.encode_special_tokens = True
    encoder = token_files._encoder(vocabularies[0])
    for text in [*random_texts(), "a <|endoftext|> b<|endoftext|>", " ".join(random_texts()), "Ġ Ġa  Ġ"]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_encoded_at_once_have_the_ids_of_the_library(vocabularies):
    library = Tokenizer.from_str(vocabularies[0])
    library.encode_special_tokens = True
    encoder = token_files._encoder.__wrapped__(vocabularies[0])
    calls = []
    find = encoder._units._learn
    encoder._units._learn = lambda units: calls.append(len(units)) or find(units)
    odd = ["a <|endoftext|> b<|endoftext|>", " ".join(random_texts()), "\x00 \x7f a\x1f \x85b \xa0 c", "\u0558 x\u0558y", "it's \n\n\tso  ", "  x"]
    texts = [*odd, *random_texts()]
    for _ in range(2):
        ids, lengths = encoder.ids_of_all(pa.array(texts))
        for text, found in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
            assert found.tolist() == library.encode(text, add_special_tokens=False).ids, text
    assert len(calls) == 1  # nothing is encoded again


def test_a_full_memo_still_finds_all_ids():
    full = units._Memo(lambda new: (np.array([ord(c) for s in new for c in s], "<u4"), np.array([len(s) for s in new])), 2)
    for strings in (["ab", "c", "ab"], ["", "c", "def"], ["def", "ab"], ["gh", "i", "j"] * 2, ["k", "lmn", "o", "p"], ["ab", "k"]):
        ids, _ = units.take(*full.find(strings))
        assert "".join(map(chr, ids)) == "".join(strings)


def test_token_files_round_trip(spark, workdir, vocabularies):
    library = Tokenizer.from_str(vocabularies[0])
    library.encode_special_tokens = True
    docs = [*ODD[:-1], (-3, "before all others"), (9, "<|endoftext|>")]
    token_files.write_token_files(rows(spark, docs), f"{workdir}/t", vocabularies[0])
    found = {r.key: r for r in token_files.read_token_files(spark, f"{workdir}/t").collect()}
    start = 0
    for key, text in sorted(docs, key=lambda d: d[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_token_files_of_no_documents(spark, workdir, vocabularies):
    token_files.write_token_files(rows(spark, []), f"{workdir}/t", vocabularies[0])
    assert token_files.read_token_files(spark, f"{workdir}/t").count() == 0


def test_near_duplicates(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed")
    texts = [*ODD[:-1], (20, base), (21, near), (22, base.upper() + "!"), (23, prose(2, 200)), (24, base + " " + prose(3, 3))]
    found = {r.doc: r for r in jaccard.near_duplicates(rows(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [found[k].group_id for k in (20, 21, 22, 23, 24)] == [20, 20, 20, 23, 20]
    assert (found[22].class_id, found[22].n_copies, found[20].n_links, found[23].n_links) == (20, 2, 2, 0)
    assert (found[7].class_id, found[1].class_id, found[2].class_id) == (4, 1, 2)
    kept = jaccard.first_of_groups(rows(spark, texts))
    assert kept.columns == rows(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 20, 23}
    assert jaccard.near_duplicates(rows(spark, [])).count() == 0


def test_a_large_group_of_near_copies_is_split_and_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    words = prose(5, 150).split()
    texts = [(k, " ".join([*words[: 3 * k], f"own{k}", *words[3 * k + 1 :]])) for k in range(40)]
    sets = {k: {tuple(t.split()[i : i + 5]) for i in range(146)} for k, t in texts}
    links = Counter(a for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    found = {r.doc: r.n_links for r in jaccard.near_duplicates(rows(spark, texts)).collect()}
    assert found == {k: links[k] for k in sets}


def test_chains_of_near_copies_stay_one_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "choose_bands", lambda *_: (64, 1))  # most chains meet whole in the first band
    texts = []
    for chain in range(12):
        words = prose(60 + chain, 130).split()
        # Only neighbours in the order 1, 3, 4, 2 are alike.
        texts += [(10 * chain + k, " ".join(words[8 * at : 8 * at + 100])) for at, k in enumerate((1, 3, 4, 2))]
    found = {r.doc: (r.group_id, r.n_links) for r in jaccard.near_duplicates(rows(spark, texts)).collect()}
    assert found == {k: (k // 10 * 10 + 1, 1 if k % 10 < 3 else 2) for k, _ in texts}


def test_bands_reach_the_recall():
    bands, in_band = jaccard.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**in_band) ** bands >= 0.999 and bands * in_band <= 128


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(8)
    bases = [prose(k, 7)[:45] for k in range(6)]
    docs = []
    for key in range(40):
        lines = []
        for _ in range(3):
            line = list(rng.choice(bases))
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice(["", "x", "yz"])
            lines.append("".join(line))
        docs.append((key, "\n".join([*lines, "short"])))
    all_lines = [(k, i, s) for k, t in docs for i, s in enumerate(t.split("\n"))]

    def alike(a, b):
        return a == b or min(len(a), len(b)) >= 25 and edits(a, b) <= 2

    expected = {(k, i) for n, (k, i, s) in enumerate(all_lines) if any(alike(s, e) for _, _, e in all_lines[:n])}
    # Equal lines share their fate: a copy goes with the earlier ones.
    found = {(r.doc, r.line) for r in line_dedup.repeated_lines(rows(spark, docs)).collect()}
    assert found == expected


def test_documents_without_their_repeated_lines(spark):
    line = prose(1, 12)
    docs = rows(spark, [*ODD[:-1], (30, f"{line}\nown words"), (31, f"  {line}\n\nother"), (32, line), (33, "***\nAll rights\nmine"), (34, "***\nAll rights\nyours")])
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    short = {33: "***\nAll rights\nmine", 34: "***\nyours"}
    once = {k: t for k, t in ODD if k != 7}  # all of 7 is in 4
    assert kept == {**once, 30: f"{line}\nown words", 31: "\nother", **short}
    assert line_dedup.without_repeated_lines(rows(spark, [])).count() == 0


def test_repeated_passages_are_found_inside_lines(spark):
    passage = ". ".join(prose(k, 12).capitalize() for k in range(5)) + "."
    docs = [*ODD, (40, f"{prose(91, 30)}. {passage} {prose(92, 9)}"), (41, f"{prose(93, 9)} so. {passage} {prose(94, 30)}")]
    (found,) = passages.repeated_passages(rows(spark, docs)).where("doc >= 40").collect()
    text = dict(docs)[41]
    assert (found.doc, found.first_doc, text[found.start : found.end].strip()) == (41, 40, passage)
    kept = {r.doc_id: r for r in passages.without_repeated_passages(rows(spark, docs)).where("doc_id != 7").collect()}
    assert kept[41].text.split() == text.replace(passage, "").split()
    assert "".join(text[s.start : s.end] for s in kept[41].kept_spans) == kept[41].text
    assert kept[40].text == dict(docs)[40] and (kept[1].text, kept[1].kept_spans) == (None, None)
    assert passages.without_repeated_passages(rows(spark, [])).count() == 0
    assert passages.repeated_passages(rows(spark, [])).count() == 0


def test_benchmark_items_are_found_with_edits_and_clean_documents_stay(spark):
    item = prose(1, 30)
    changed = item.replace(item[50:53], "zz", 1).upper()
    docs = rows(spark, [*ODD, (50, f"{prose(2, 50)} {item} {prose(3, 50)}"), (51, f"{prose(4, 9)}\n{changed}!"), (52, prose(5, 90))])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(6, 30))], "item_id long, text string")
    assert {(r.doc, r.item) for r in decontamination.contained_items(docs, items).collect()} == {(50, 1), (51, 1)}
    kept = decontamination.without_benchmark(docs, items)
    assert Counter(r.doc_id for r in kept.collect()) == Counter([k for k, _ in ODD] + [52])
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == docs.count()


def test_alignment_is_exact_within_the_allowed_edits():
    rng = random.Random(3)
    for _ in range(150):
        wanted = "".join(rng.choices("ab c", k=60))
        copy = list(wanted)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "c", "bb"])
        noise = "".join(rng.choices("ab c", k=30))
        text = noise + "".join(copy) + noise
        row = [0] * (len(text) + 1)
        for i, x in enumerate(wanted, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        index = decontamination.ItemIndex([(1, wanted.encode())], 0.1)
        found = dict(index.search(text.encode()))
        assert found == ({1: min(row)} if min(row) <= index.items[0][2] else {})


def test_quality_counts_and_verdicts(spark):
    good = [(100 + k, f"{prose(k, 80)}.\n{prose(k + 500, 20)}") for k in range(30)]
    junk = [(200, "buy now " * 40), (201, " ".join(f"{w}###" for w in prose(7, 60).split())), (202, "a b\na b\n c d e a b c d e")]
    docs = [*ODD[:-1], *good, *junk]
    found = {r.doc_id: r for r in quality.judged(rows(spark, docs)).collect()}
    for key, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        c = found[key].counts
        assert (c.n_words, c.word_chars, c.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert c.n_dup_lines == len(lines) - len(set(lines)) and c.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert {k for k, r in found.items() if r.kept} == {k for k, _ in good}
    assert {r.doc_id for r in quality.keep_good(rows(spark, docs)).collect()} == {k for k, _ in good}
    assert quality.judged(rows(spark, [])).count() == 0


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(6)
    tongues = [prose(k, 15).split() for k in (1, 2)]  # the word before tells which 15 of the 30 may follow
    texts = [(k, " ".join(rng.choices(tongues[k % 2], k=60))) for k in range(200)] + ODD
    docs = rows(spark, texts).selectExpr("*", "doc_id % 5 = 1 and doc_id > 9 as held")
    scores = pitman_yor.scored(docs, "held")
    found = scores.collect()
    assert len(found) == len(texts)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    spread = {r.held_out: r.perplexity for r in pitman_yor.perplexity(scores).collect()}
    assert spread[True] < 20
    assert pitman_yor.scored(docs.limit(0), "held").count() == 0


def test_language_model_keeps_no_row_for_each_word_pair(spark, monkeypatch):
    rng = random.Random(15)
    words = prose(90, 400).split()
    texts = {k: " ".join(rng.choices(words, k=100)) + f"\x1c \x0bONCE{k}\n" for k in range(60)} | {60: None, 61: " \t"}
    kept, staged = [], pitman_yor.staged
    monkeypatch.setattr(pitman_yor, "staged", lambda df, purpose: kept.append((purpose, staged(df, purpose))) or kept[-1][1])
    monkeypatch.setattr(pitman_yor, "_PART_PAIRS", 1000, raising=False)  # several parts
    found = pitman_yor.scored(rows(spark, texts.items()).selectExpr("*", "doc_id % 5 = 1 as held"), "held").collect()
    tokens = {k: [*(t or "").encode().lower().split(), b""] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if k % 5 != 1 for w in t)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for row in found:
        seen = [counts[w] for w in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(seen), sum(n > 0 for n in seen), total)
        assert abs(row.base_score - sum(math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1))) for n in seen)) < 1e-3
    pairs = {pair for t in tokens.values() for pair in zip([None, *t], t, strict=False)}
    assert sum(df.count() for purpose, df in kept if purpose != "word-counts") < len(pairs) / 10


def test_predictive_probabilities_add_up_to_one(spark):
    import numpy as np

    counts = np.random.default_rng(2).poisson(0.4, (12, 30)) * 3
    counts = np.hstack([counts[:, counts.any(axis=0)], np.zeros((12, 1), int)])  # the last word stands for all that training never saw
    pairs = [(c, w - 15, int(n)) for c, row in enumerate(counts) for w, n in enumerate(row)]
    found = pitman_yor.pair_scores(spark.createDataFrame(pairs, "before long, word long, n long")).collect()
    assert len(found) == len(pairs)
    assert np.allclose([sum(10**r.model for r in found if r.before == c) for c in range(12)], 1)


def test_language_model_learns_what_follows_each_of_many_words(spark):
    rng = random.Random(9)
    pairs = [f"left{k} right{k}" for k in range(3000)]  # 6,000 words, half of them told by the one before
    docs = rows(spark, [(k, " ".join(rng.sample(pairs, 300))) for k in range(100)]).selectExpr("*", "doc_id % 10 = 0 as held")
    spread = {r.held_out: r.perplexity for r in pitman_yor.perplexity(pitman_yor.scored(docs, "held")).collect()}
    assert spread[True] < 150


def test_nonsense_scores_below_prose(spark):
    rng = random.Random(12)
    words = prose(70, 300).split()
    texts = [(k, " ".join(rng.choices(words, k=80))) for k in range(100)]
    made_up = [(1000 + k, prose(2000 + k, 80)) for k in range(5)]  # letters at random
    docs = rows(spark, [*texts, *made_up]).selectExpr("*", "doc_id % 10 = 1 or doc_id >= 1000 as held")
    each = {r.doc_id: r.score / r.n_tokens for r in pitman_yor.scored(docs, "held").collect()}
    assert max(each[k] for k, _ in made_up) < min(each[k] for k, _ in texts) - 1


def test_seating_follows_its_exact_distribution():
    import numpy as np

    discount, customers = 0.6, 9
    for new in (0.05, 0.8, 6.0):
        ways = {1: 1.0}  # weight of each number of tables, as customers come in
        for seated in range(1, customers):
            after = Counter()
            for tables, weight in ways.items():
                after[tables] += weight * (seated - discount * tables)
                after[tables + 1] += weight * new
            ways = after
        mean = sum(t * w for t, w in ways.items()) / sum(ways.values())
        drawn = pitman_yor.seat(np.full(60_000, customers), discount, np.full(60_000, new), np.random.default_rng(5))
        assert abs(drawn.mean() - mean) < 0.05 * mean
    mixed = pitman_yor.seat(np.array([1, 500, 2, 1]), discount, np.full(4, 1e9), np.random.default_rng(5))
    assert mixed.tolist() == [1, 500, 2, 1]


def test_spelling_is_learnt_and_shares_what_known_words_leave(spark):
    words = spark.createDataFrame([(b"anna",), (b"nan",), (b"",)], "word binary")
    spelling, rest = pitman_yor.learnt_spelling(words)
    same, near, far, empty = spelling.of([b"anna", b"nana", b"qxzv", b""])
    assert far < near and rest < 0
    assert abs(10**rest + 10**same + 10 ** spelling.of([b"nan"])[0] + 10**empty - 1) < 1e-6
