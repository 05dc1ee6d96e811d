"""Text operators against brute force on small rows; all texts are made up for these tests."""

import hashlib
import os
import re
import tracemalloc
from fractions import Fraction
from itertools import combinations

import pytest

from tallyframe.llm import bpe, jaccard, lines, mixing, passages, private_data, quality, token_counts
from tallyframe.llm.pretokens import SPLIT_PATTERN

WORDS = [f"word{i}" for i in range(400)]
LONG = " ".join(WORDS)
SCHEMA = "doc_id bigint, text string, source string, key string, size string, n string"


def table(spark, texts, sources=None):
    """Documents with ids from 0, and columns whose names the operators use inside."""
    rows = [(i, t, (sources or ["a"] * len(texts))[i], "k", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   ", "\n\n", "one", "é 日本 👍🏽", "x" * 50_000, LONG, LONG, None]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_private_data_matches_plain_patterns(spark):
    texts = [*ODD, "mail a.b@c.example.com, d@e.f.g now", "é at 10.0.0.1 or 300.1.1.1 or 1.2.3.4.5.6.7.8", "4539 1488 0343 6467 and 4539 1488 0343 6468", "+1 (632) 555-4827 +12", "a@b@c.d @x", "9" * 3000]
    found = {r.doc_id: r for r in private_data.find_private_data(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = [[(s.start, s.end) for s in found[i][k]] for k in ("email", "ip")]
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text or "")]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text or "") if all(int(p) < 256 for p in m[0].split("."))]
        assert spans == [emails, ips]
    assert [s.value for s in found[len(ODD) + 2].card] == ["4539 1488 0343 6467"]
    assert [s.value for s in found[len(ODD) + 3].phone] == ["+1 (632) 555-4827"]


def test_labelers_that_agree_are_trusted():
    chance = private_data.estimate_votes({(1, 1, 0): 50, (0, 0, 1): 50, (0, 0, 0): 20}, [True, True, False])
    assert chance[1, 1, 0] > 0.95 > 0.05 > chance[0, 0, 1]


def test_phone_without_country_code_is_found_by_votes(spark):
    texts = [f"please call (555) 123-{i:04d} today" for i in range(40)] + [f"order {1234567 + i} of May" for i in range(40)]
    found = private_data.find_private_data(table(spark, texts)).selectExpr("doc_id", "size(local_phone) n").collect()
    assert {r.doc_id for r in found if r.n} == set(range(40))


def test_mix_reaches_targets_and_agrees_with_itself(spark):
    texts = [" ".join(WORDS[: i % 9]) for i in range(600)] + ODD
    sources = [["a", "b", "c", None][i % 7 % 4] for i in range(len(texts))]
    first, again = (sorted(map(tuple, mixing.mix_sources(table(spark, texts, sources)).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == len(texts)
    taken, target, size = {}, {}, {}
    for _, source, words, source_size, goal, _, copies in first:
        taken[source] = taken.get(source, 0) + words * copies
        target[source], size[source] = goal, source_size
        assert 0 <= copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for s in target:
        assert target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 401


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(table(spark, [])).count() == 0
    assert mixing.apply_mix(table(spark, [None, ""])).columns == SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, "a  b \n c", "<|endoftext|> a<|endoftext|>", "don't 'll  "]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, texts), tokenizer("byte_bpe_50k.json")).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_bpe_round_trip_matches_the_library(spark):
    import tiktoken

    texts = [t for t in ODD if t is None or len(t) < 5_000] + ["a  b \n c", "aaaaaaaaab" * 20, "don't 'll  "]
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    encoded = bpe.encode(table(spark, texts), ranks)
    rows = bpe.decode(encoded, ranks).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    digests = {r.doc_id: r.decoded_sha256 for r in bpe.round_trip_digests(table(spark, texts), ranks).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_encoding_keeps_no_words():
    codec = bpe.Codec(bpe.read_ranks(tokenizer("byte_bpe_50k.tiktoken")))
    texts = [" ".join(f"{word}{at}{word[::-1]}" for word in WORDS) for at in range(50)]
    codec.decode(codec.encode(texts[:2]))
    tracemalloc.start()
    assert codec.decode(codec.encode(texts)) == [t.encode() for t in texts]
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < 100_000


def test_quality_learns_what_labels_mark(spark):
    good = [" ".join(WORDS[i : i + 30]) for i in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in WORDS[i : i + 30]) for i in range(150)]
    docs = table(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(0, 1), (0, 0), (1, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 150) for i in range(0, 300, 3))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 300 + len(ODD)
    assert not quality.fit(docs, labels.limit(0)).any()


def _classes(keys, linked):
    group = {k: k for k in keys}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("width, least", [(4, Fraction(85, 100)), (5, Fraction(4, 5))])
def test_near_duplicates_match_all_pairs(spark, width, least):
    texts = [*ODD]
    for n in (3, 8, 30, 90, 200, 390):
        for edits in (0, 1, 2, 3, 5, 8):
            words = WORDS[:n]
            for e in range(min(edits, n)):
                words[e * n // max(edits, 1)] = f"new{e}"
            texts += [" ".join(words), " ".join(words[: n - edits]).upper()]
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, texts), width=width, least=least).collect()}
    classes = _classes(range(len(texts)), linked)
    assert found == {i: (len(s), classes[i]) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in jaccard.drop_near_duplicates(table(spark, texts), width=width, least=least).collect()}
    assert kept == {i for i in classes if classes[i] == i}


def test_one_near_duplicate_stays_whatever_its_key(spark):
    copies = [" ".join([*WORDS[:100], f"end{i}"]) for i in range(3)]
    other = [" ".join([*WORDS[200:300], f"end{i}"]) for i in range(3)]
    rows = [(1, copies[0]), (1, copies[1]), (None, copies[2]), (None, other[0]), (None, other[1]), (None, ""), (2, None)]
    kept = jaccard.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 2]
    assert len({r.text for r in kept} & {*other}) == 1


def test_lines_within_two_edits_are_dropped_once(spark):
    line = "this line of the made-up text repeats"
    texts = [*ODD, f"first\n{line}\nlast", f"{line}!\nshort\nshort", f"x{line}y", f"{line}\n{line[3:]}", line.replace("made-up", "other")]
    docs = table(spark, texts)
    found = {r.doc_id: r.repeats for r in lines.repeated_lines(docs).collect()}
    n = len(ODD)
    assert found == {8: [0], n + 1: [0], n + 2: [0], n + 3: [0]}
    shorter = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert len(shorter) == len(texts) and shorter[n + 1] == "short\nshort" and shorter[n + 3] == line[3:] and shorter[0] is None


def test_short_lines_repeat_if_equal(spark):
    texts = ["All rights reserved.\nAnd.\nRead more", "own\nAll rights reserved.\nAnd.\nRead more", "All rights reserved!"]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "own\nAnd.\nRead more", 2: texts[2]}


def test_passages_are_found_inside_lines(spark):
    shared = " ".join(f"shared{i}" for i in range(55))
    texts = [f"{' '.join(WORDS[:90])} {shared} tail one", f"other start\n{shared.upper()} {' '.join(WORDS[200:300])}", " ".join(WORDS[100:190]), None, "", "few words"]
    found = passages.repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(1, [0])]
    assert [texts[1].encode()[start:end].decode() for start, end in found[0].spans] == [shared.upper()]


def test_paragraphs_with_changed_words_are_found(spark):
    def changed(words, *places):
        return " ".join("new" if i in places else w for i, w in enumerate(words))

    filler = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"]
    one, two = WORDS[:60], WORDS[100:200]
    texts = [f"{filler[0]}\n{changed(one)}", f"é {filler[1]}\n{changed(one, 20)}", f"{filler[2]}\n{changed(two)}", f"{changed(two, 33, 66)}\n{filler[3]}", "a short text", "A short  text", "no copy"]
    found = {r.doc_id: (r.kept_in, [texts[r.doc_id].encode()[a:b].decode() for a, b in r.spans]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert found == {1: ([0], [changed(one, 20)]), 3: ([2], [changed(two, 33, 66)]), 5: ([4], [texts[5]])}


def test_similar_paragraphs_are_found_among_many_that_share_words(spark):
    base = WORDS[:60]
    texts = []
    for i in range(150):  # pairs of similar paragraphs; those of different pairs share half of their words
        own = [f"own{i // 2}x{j}" if j >= 20 else w for j, w in enumerate(base)]
        own[40] = f"changed{i}"
        texts.append(" ".join(own))
    found = {r.doc_id: r.spans for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert {i: [tuple(s) for s in spans] for i, spans in found.items()} == {i: [(0, len(texts[i]))] for i in range(1, 150, 2)}


@pytest.mark.parametrize("find", [private_data.find_private_data, jaccard.near_duplicates, lines.repeated_lines, lines.drop_repeated_lines, passages.repeated_passages])
def test_empty_tables_give_empty_results(spark, find):
    assert find(table(spark, [])).count() == 0
