"""Operators on whole documents against brute force, round trips and held-out accuracy."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from starhouse.llm import cross_entropy, decontamination, language_id, near_dedup, quality, quotations, warc
from tests.llm.texts import documents, random_words, shared_passage_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies(seed):
    """Made-up texts: families of copies with a few words changed, whole copies and short texts."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(6):
        base = random_words(rng, rng.randrange(20, 300))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(10**6))
            texts.append(" ".join(copy))
    return texts + texts[8:12]


@pytest.mark.parametrize("block_docs", [1000, 5])
def test_near_duplicate_groups_match_all_pairs(spark, block_docs):
    texts = near_copies(3)
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    found = near_dedup.find_near_duplicates(documents(spark, texts), block_docs=block_docs)
    rows = sorted(found.select("row.doc_id", "n_shingles", "component_id", "kept").collect())
    assert [tuple(r) for r in rows] == [(i, len(sets[i]), find(i), find(i) == i) for i in range(len(texts))]


@pytest.mark.parametrize("block_docs", [1000, 7])
def test_a_long_chain_of_near_copies_is_one_group(spark, block_docs):
    # Made-up texts: each changes one more word of the one before, so only neighbours are alike.
    rng = random.Random(5)
    words, texts = random_words(rng, 150), []
    for i in range(120):
        words[i * 37 % 150] = f"new{i}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    found = near_dedup.find_near_duplicates(documents(spark, texts), block_docs=block_docs)
    assert {r.component_id for r in found.collect()} == {0}


def test_contamination_matches_a_window_search(spark):
    rng = random.Random(4)
    items = [(1, "Alpha beta, gamma"), (2, " ".join(random_words(rng, 40))), (10, " ".join(random_words(rng, 10))), (3, None), (4, "?!"), (None, "lone item")]
    texts = [None, "", "so ALPHA-beta gamma!", "lone item"] + [
        " ".join(random_words(rng, 20) + items[k][1].upper().split()[a:b] + random_words(rng, 5)) for k, a, b in
        [(1, 0, 40), (1, 5, 14), (1, 5, 15), (2, 0, 10), (2, 1, 10)]]
    alnum = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for text in texts:
        words, hit, names = alnum.findall((text or "").lower()), set(), set()
        for name, item in items:
            wanted = alnum.findall((item or "").lower())
            size = min(10, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        expected.append((len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, texts), benchmark).select("row.doc_id", "n_words", "n_hit", "items")
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected


def test_short_benchmark_items_drop_only_texts_made_of_them(spark, tmp_dir):
    # Made-up items and texts.
    long_item = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([(1, "Paris"), (2, long_item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    texts = ["We went to Paris by train last year", "Paris!", "So Paris", f"{'word ' * 50}{long_item}", "Nothing here", None]
    kept = corpus_pipeline.drop_contaminated(spark, documents(spark, texts), tmp_dir).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [0, 4, 5]


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(6)
    prose = "\n".join(" ".join(random_words(rng, 12)) + "." for _ in range(8))
    table = "\n".join(" | ".join(random_words(rng, 12)) for _ in range(8))
    texts = [prose, prose + "\nAll rights reserved.", table, "short text.", None, "", "a b c. " * 40, *shared_passage_texts(2)]
    rows = {r.row.doc_id: r for r in quality.assess_quality(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(7)] == [True, True, False, False, False, False, False]
    assert rows[0].text == rows[1].text == prose
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {p for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_text_of_any_script_can_pass(spark):
    # Made-up lines that end as sentences of their script do.
    ends = {"क ख": "।", "ا ب": "؟", "ا ت": "۔", "ก ข": "", "山 水": "。", "Ա Բ": "։"}
    texts = ["\n".join(" ".join(f"{letters[0]}{i}x{k}" for i in range(9)) + letters[2] + end for k in range(8)) for letters, end in ends.items()]
    texts += ["\n".join("Datenschutzerklärung lesen." for _ in range(60)), "\n".join(" ".join(f"w{i}x{k}" for i in range(9)) for k in range(8))]
    found = quality.assess_quality(documents(spark, texts)).select("row.doc_id", "kept").collect()
    assert [r.kept for r in sorted(found)] == [True] * len(ends) + [False] * 2


def invented_language(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "ou", "la"]}
    rows = [(i, invented_language(rng, parts[lang], 40), lang) for i in range(150) for lang in [rng.choice(list(parts))]]
    labelled = spark.createDataFrame([*rows[:100], (900, None, "aa"), (901, "ka", None), (902, "...", "bb")], "doc_id long, text string, lang string")
    model = language_id.learn_languages(labelled, per_language=30, clusters=3)
    texts = [r[1] for r in rows[100:]] + [None, "", "12 !"]
    found = language_id.predict_languages(documents(spark, texts), model).select("row.doc_id", "lang_pred", "score").collect()
    got = [r.lang_pred for r in sorted(found)]
    assert got == [r[2] for r in rows[100:]] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(documents(spark, texts), nothing).collect()} == {"und"}


def test_target_like_texts_score_lower(spark):
    rng = random.Random(8)
    texts = [invented_language(rng, ["ka", "to", "mi"] if i % 2 else ["sch", "ung", "er"], 60) for i in range(60)] + [None, ""]
    targets = spark.createDataFrame([(i,) for i in range(1, 40, 2)] + [(None,)], "doc_id long")
    rows = {r[0]: r for r in cross_entropy.score_documents(documents(spark, texts), targets).select("row.doc_id", "n_tokens", "score").collect()}
    assert max(rows[i].score for i in range(41, 60, 2)) < min(rows[i].score for i in range(40, 60, 2))
    assert (rows[60].n_tokens, rows[60].score, rows[61].score) == (0, None, None)


def test_scores_match_counted_word_pairs(spark):
    # Made-up texts. The Cyrillic and the Chinese ones differ in their words only, not in spacing or length.
    rng = random.Random(9)
    wholes = [["мама", "рама", "мыла"], ["небо", "море", "поле"], ["山", "水，", "火"], ["天", "地。", "人"], ["Don't", "x-1", "end."], ["ไทย", "한국", "🙂é"]]
    texts = [("" if k in (2, 3) else " ").join(rng.choices(wholes[k], k=12)) for _ in range(8) for k in range(6)] + [None, "", " \n", "once"]
    targets = {i for i in range(48) if i % 2 == 0 and i < 36}
    alone = "\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E\u0E00-\u107F\u1780-\u17FF\u2000-\u9FFF\uF000-\U0010FFFF"
    found = [re.findall(f"[{alone}]|[^{alone}\\s]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    grams = [Counter([*w, None, *zip([None, *w], [*w, None])]) if w else Counter() for w in found]
    vocabulary = len({g for c in grams for g in c if not isinstance(g, tuple)})
    every = [sum((c for i, c in enumerate(grams) if (i in targets) == side), Counter()) for side in (True, False)]

    def losses(i):
        counts = [c - grams[i] if (i in targets) == side else c for side, c in zip((True, False), every)]
        sizes = [sum(n for g, n in c.items() if not isinstance(g, tuple)) for c in counts]
        for c, size in zip(counts, sizes):
            total = 0
            for v, w in zip([None, *found[i]], [*found[i], None]):
                p = (counts[0][w] + counts[1][w] + 1) / (sum(sizes) + vocabulary)
                p = 0.8 * c[w] / size + 0.2 * p
                total -= math.log(0.8 * c[v, w] / c[v] + 0.2 * p if c[v] else p)
            yield total / (len(found[i]) + 1)

    ids = spark.createDataFrame([(i,) for i in [*targets, *range(900, 950)]], "doc_id long")  # some have no document
    for batch_bytes in (1 << 23, 500):
        rows = sorted(cross_entropy.score_documents(documents(spark, texts), ids, batch_bytes).select(
            "row.doc_id", "n_tokens", "target_loss", "background_loss", "score").collect())
        assert [r.n_tokens for r in rows] == [len(w) for w in found]
        for r in rows:
            expected = list(losses(r.doc_id)) if found[r.doc_id] else None
            assert [r.target_loss, r.background_loss] == (pytest.approx(expected) if expected else [None, None])
    scores = {k: [r.score for r in rows[36:48] if r.doc_id % 6 == k] for k in range(4)}
    assert max(scores[0]) < min(scores[1]) and max(scores[2]) < min(scores[3])


def test_archives_give_back_every_page(spark, tmp_dir):
    # Made-up pages: equal payloads above and below the limit, nulls, line breaks in a URL, a repeated row.
    big, small = "é" * 600, "x" * 999
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (7, "http://b", big), (3, "http://c", small), (4, "http://d", small),
             (5, "http://e", None), (6, "http://f", ""), (None, "http://g", big), (9, "http://h", "once\r\n\r\n" * 500), (9, "http://h", "once\r\n\r\n" * 500)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_dir}/warc")
    got = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload))
                  for r in warc.read_records(index, f"{tmp_dir}/warc").collect())
    expected = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = html == big and page != 7
        expected[(page, "revisit" if revisit else "response", 7 if revisit else None, len(data), hashlib.sha1(data).hexdigest(),
                  None if revisit else data)] += 1
    assert got == expected
    assert warc.read_records(index.where("page_id = 3"), f"{tmp_dir}/warc").first().payload.decode() == small


def test_replies_follow_what_they_quote(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "How are you?\nFine weather."), (1, 1, "user", "Another topic."), (1, 2, "bot", "> how  are you?\nWell."),
            (1, 3, "user", "> > How are you?\n> Well.\nGood."), (1, 4, "bot", "> Never said.\nWhat?"), (2, 0, "user", "> Another topic.\nHi"),
            (1, 5, "bot", None), (None, 0, "user", "> Well.\nx"), (1, 2, "bot", "> how  are you?\nWell.")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    got = [(r.conv_id, r.thread, r.turn, r.reply_to, r.text, r.n_quoted, r.n_linked) for r in found]
    assert got == [
        (None, 0, 0, None, "x", 0, 0), (1, 0, 0, None, "How are you?\nFine weather.", 0, 0), (1, 0, 2, 0, "Well.", 1, 1), (1, 0, 2, 0, "Well.", 1, 1),
        (1, 0, 3, 2, "Good.", 2, 2), (1, 1, 1, None, "Another topic.", 0, 0), (1, 4, 4, None, "What?", 1, 0), (1, 5, 5, None, "", 0, 0),
        (2, 0, 0, None, "Hi", 1, 0)]


def test_quotes_link_to_the_last_message_that_said_them(spark):
    # Made-up chat turns: a sentence said twice, and one whose quote was wrapped anew.
    rows = [(1, 0, "user", "Yes."), (1, 1, "bot", "Is this a question of some length?\nOr two?"), (1, 2, "user", "Yes."), (1, 3, "bot", "> Yes.\nGood."),
            (1, 4, "user", "> Is this a question\n> of some length?\nIt is."), (1, 5, "bot", "> Yes.\n> > Or two?\nYes.")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.n_quoted, r.n_linked) for r in found} == {
        0: (None, 0, 0), 1: (None, 0, 0), 2: (None, 0, 0), 3: (2, 1, 1), 4: (1, 1, 1), 5: (2, 2, 2)}
    # Each message answers the one before it.
    chain = [(c, t, "user", f"> Part {t - 1}.\nPart {t}.") for c in (1, 2) for t in range(c * 20)]
    found = quotations.link_quotations(spark.createDataFrame(chain, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == 60 and {r.thread for r in found} == {0}


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.find_near_duplicates(none).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.find_contamination(documents(spark, ["a b"]), benchmark).first().n_hit == 0
    assert quality.assess_quality(none).count() == 0
    assert cross_entropy.score_documents(none, none).count() == 0
    assert quotations.link_quotations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_batches_send_rows_only_for_what_they_hold(spark):
    table = pa.table({"is_doc": [True, True], "id": [1, 2], "text": ["one two three", None]})
    batch = cross_entropy._Batch(table)
    assert batch.send(0, 100_000).num_rows <= len(batch.grams) == 3 + 1 + 4
    assert batch.send(0, 1).num_rows == 1


def test_one_row_of_each_group_of_copies_stays(spark):
    # Made-up texts: repeated rows, a missing id, and one id that stands for a copy and for a text of its own.
    rng = random.Random(12)
    a, b, c, d = (" ".join(random_words(rng, 60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (6, a + " more"), (3, b), (2, c), (None, d), (None, d), (4, None), (4, None), (5, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_hash string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (3, b), (2, c), (None, d), (4, None), (5, None)])
