"""Tests for word segmentation, token cleaning and tagging."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.small_tables import EDGE_CASE_TEXTS, make_han_word
from tests.support import Tables, assert_rows, collect_records, collect_rows
from tests.test_scaling import shuffled_columns
from topicmill.jobs import features, news, words
from topicmill.kernels.cuts import cut, build_prefix_table
from topicmill.kernels.viterbi import decode_labels
from topicmill.operators import tagging


def to_token_rows(tokens_by_id: dict) -> list[tuple]:
    return [(key, tokens, len(tokens)) for key, tokens in tokens_by_id.items()]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.dictionaries(
        st.text("aé中😀", min_size=1, max_size=4), st.sampled_from([1, 2, 4, 50])
    ),
    st.lists(st.text("aé中😀 \0", max_size=25), min_size=1, max_size=5),
)
def test_batch_segmentation_matches_reference(freqs, texts):
    lexicon = plain.Lexicon({term: (freq,) for term, freq in freqs.items()})
    prefixes = build_prefix_table(
        list(freqs), np.array([lexicon.score(term) for term in freqs])
    )
    for use_best_path, segment in (
        (True, lexicon.best_path),
        (False, lexicon.longest_match),
    ):
        tokens = cut(texts, prefixes, lexicon.score("?"), use_best_path, False)
        assert tokens.to_pylist() == [segment(text) for text in texts]


def test_best_path(spark, tables):
    assert_rows(
        words.segment_best_path(spark, tables.path),
        to_token_rows(plain.note_cuts(tables)),
    )


def test_longest_match(spark, tables):
    lexicon = plain.lexicon(tables)
    expected = {
        n: lexicon.longest_match("".join(tokens))
        for n, tokens in plain.note_cuts(tables).items()
    }
    assert_rows(
        words.segment_longest_match(spark, tables.path), to_token_rows(expected)
    )


def test_segmenters_differ_on_ambiguous_phrase(spark, built):
    best, longest = (
        [row[1] for row in collect_rows(job(spark, built.path))]
        for job in (words.segment_best_path, words.segment_longest_match)
    )
    assert ["研究", "生命", "起源"] in best and ["研究生", "命", "起源"] in longest


def test_tag_terms_uses_lexicon_tags(spark, tables):
    entries = plain.lexicon(tables).entries
    expected = [
        (note_id, position, token, token in entries, entries.get(token, [0, None])[1])
        for note_id, tokens in plain.note_cuts(tables).items()
        for position, token in enumerate(tokens)
    ]
    assert_rows(words.tag_terms(spark, tables.path), expected)


def test_news_tokens(spark, tables):
    expected = plain.news_tokens(tables, dict(tables.rows("news_lines")))
    assert_rows(news.news_clean_tokens(spark, tables.path), to_token_rows(expected))


def test_tokens_match_reference_without_broadcast(spark, built, no_broadcast):
    expected = plain.news_tokens(built, dict(built.rows("news_lines")))
    assert_rows(news.news_clean_tokens(spark, built.path), to_token_rows(expected))
    assert_rows(
        words.segment_best_path(spark, built.path),
        to_token_rows(plain.note_cuts(built)),
    )


def placed(tokens: list[str]) -> set[tuple[int, str]]:
    return set(zip(accumulate(map(len, tokens)), tokens))


def test_held_out_word_recall_and_precision_by_length(spark, supplied, tmp_path):
    entries = plain.lexicon(supplied).entries
    gold_tokens = plain.note_cuts(supplied)
    vocab = sorted(
        {
            t
            for tokens in gold_tokens.values()
            for t in tokens
            if regex.match(r"\p{Lo}{2,}$", t)
        }
    )
    held_out = set(random.Random(5).sample(vocab, len(vocab) // 20))
    train_entries = [
        row
        for row in supplied.rows("dict_entries")
        if plain.strip(row[2]) not in held_out
    ]
    input_tables = Tables.write(
        tmp_path, travel_notes=supplied.rows("travel_notes"), dict_entries=train_entries
    )
    recall_hits = defaultdict(list)
    precision_hits = defaultdict(list)
    for row in collect_records(
        words.segment_unknown_words(spark, input_tables.path), "note_id"
    ):
        gold, predicted = placed(gold_tokens[row["note_id"]]), placed(row["tokens"])
        # There is no ground truth for tokens that are out of vocabulary even in the full lexicon.
        oov_offsets = {end for end, token in gold if token not in entries}
        for end, token in gold | predicted:
            if token in held_out and (end, token) in gold:
                recall_hits[min(len(token), 4)].append((end, token) in predicted)
            if token in row["new_words"] and (end, token) in predicted:
                if oov_offsets.isdisjoint(range(end - len(token) + 1, end + 1)):
                    precision_hits[min(len(token), 4)].append((end, token) in gold)
    # Many long words are compounds of two lexicon words, and one or two occurrences are too few
    # to distinguish a compound from chance co-occurrence.
    for length, min_score in ((2, 0.9), (3, 0.8), (4, 0.6)):
        assert (
            np.mean(recall_hits[length]) >= min_score
            and np.mean(precision_hits[length]) >= min_score
        )


def test_segmenter_scores_are_null_without_valid_annotations(spark, built, tmp_path):
    table_names = ("wire_texts", "wire_hand_tags", "dict_entries")
    input_rows = {name: built.rows(name)[:6] for name in table_names}
    rows = collect_rows(
        words.segmenter_accuracy(spark, Tables.write(tmp_path, **input_rows).path)
    )
    assert [row[1:] for row in rows] == [(0, 0, 0, 0, 0, None, None, None)] * 2


def test_segmenters_are_scored_against_gold_annotations(spark, tables):
    lexicon = plain.lexicon(tables)
    texts_by_id = dict(tables.rows("wire_texts"))
    annotated = [
        (n, [item["word"] for item in tagged or []])
        for n, tagged in tables.rows("wire_hand_tags")
    ]
    valid = [(n, tokens) for n, tokens in annotated if tokens and all(tokens)]
    gold_docs = [
        tokens
        for n, tokens in valid
        if "".join(tokens) == plain.strip(texts_by_id.get(n))
    ]
    n_words = sum(map(len, gold_docs))
    n_oov = sum(
        len(word) > 1 and word not in lexicon.entries
        for tokens in gold_docs
        for word in tokens
    )
    expected = []
    for method in (lexicon.best_path, lexicon.longest_match):
        predictions = [method("".join(tokens)) for tokens in gold_docs]
        n_tokens = sum(map(len, predictions))
        n_correct = sum(
            len(placed(pred) & placed(gold))
            for pred, gold in zip(predictions, gold_docs)
        )
        scores = [
            n_correct / n_tokens,
            n_correct / n_words,
            2 * n_correct / (n_tokens + n_words),
        ]
        counts = len(gold_docs), n_words, n_tokens, n_correct, n_oov
        expected.append((f"segment_{method.__name__}", *counts, *scores))
    assert_rows(words.segmenter_accuracy(spark, tables.path), expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=4), st.integers(0, 10**6))
def test_viterbi_decoding_matches_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths, dtype=int))[:-1]:
        paths = np.array(list(product(range(3), repeat=len(emissions))), int)
        totals = emissions[np.arange(len(emissions)), paths].sum(axis=1)
        expected.extend(
            paths[(totals + transitions[paths[:, :-1], paths[:, 1:]].sum(1)).argmax()]
        )
    assert (
        decode_labels(scores, np.array(lengths, int), transitions).tolist() == expected
    )


def test_context_disambiguates_noun_and_verb(spark, tmp_path):
    rng = random.Random(4)
    nouns, verbs = (
        [make_han_word(offset + 2 * n, 2) for n in range(20)] for offset in (0, 100)
    )
    template = [
        (nouns, "n"),
        ([*verbs[:3], "教授"], "v"),
        (["的"], "u"),
        ([*nouns[:3], "教授"], "n"),
    ]
    texts = [
        [(rng.choice(options), tag) for options, tag in template] for _ in range(200)
    ]
    entries = [*product(nouns, "n"), *product(verbs, "v"), ("的", "u"), ("教授", "n")]
    input_tables = Tables.write(
        tmp_path,
        wire_texts=[
            (n, "".join(word for word, _ in text)) for n, text in enumerate(texts)
        ],
        wire_hand_tags=list(enumerate(texts[:80])),
        dict_entries=[
            (n, "base", term, 500, tag) for n, (term, tag) in enumerate(entries)
        ],
    )
    rows = collect_records(
        words.tag_wire_texts(spark, input_tables.path), "text_id", "token_pos"
    )
    assert [(row["token"], row["word_tag"]) for row in rows] == sum(texts, [])
    assert {row["tag_source"] for row in rows if row["token"] == "教授"} == {
        "lexicon",
        "context",
    }


def test_tagger_predicts_entity_types_for_held_out_names(spark, supplied, tmp_path):
    entries = supplied.rows("dict_entries")
    train_entries = [
        row for row in entries if row[4] not in tagging.ENTITY_TYPES or row[0] % 3
    ]
    wire_rows = {name: supplied.rows(name) for name in ("wire_texts", "wire_hand_tags")}
    input_tables = Tables.write(tmp_path, dict_entries=train_entries, **wire_rows)
    rows = collect_records(words.tagger_accuracy(spark, input_tables.path), "word_tag")
    oov_metrics = {row["word_tag"]: row for row in rows if not row["in_lexicon"]}
    for tag in tagging.ENTITY_TYPES:
        assert (
            oov_metrics[tag]["tag_recall"] >= 0.5
            and oov_metrics[tag]["tag_precision"] >= 0.5
        )
    assert sum(row["n_correct"] for row in rows) >= 0.9 * sum(
        row["n_words"] for row in rows
    )


def test_out_of_vocabulary_names_are_tagged_from_context(spark, tmp_path):
    rng = random.Random(2)
    templates = {"nr": "记者{}报道", "ns": "前往{}旅行", "nt": "加入{}工作"}
    names = {
        tag: [make_han_word(300 * i + 3 * n, 3) for n in range(40)]
        for i, tag in enumerate(templates)
    }
    entries = [(name, tag) for tag in templates for name in names[tag][:30]]
    entries += [
        (word, "v") for template in templates.values() for word in template.split("{}")
    ]
    entries += [("作  者", None)]
    lines = [
        f"1.txt\t【 作  者 】{make_han_word(2000 + 3 * n, 3)} 2024 "
        + "，".join(
            templates[t].format(rng.choice(names[t]))
            for t in rng.sample(list(templates), 3)
        )
        for n in range(150)
    ]
    input_tables = Tables.write(
        tmp_path,
        news_lines=list(enumerate(lines + [None, "no tab", "2.txt\t", "3.txt\t！"])),
        dict_entries=[
            (n, "base", term, 500, tag) for n, (term, tag) in enumerate(entries)
        ],
    )
    tags_by_token = defaultdict(set)
    for row in collect_records(
        words.tag_entities_in_context(spark, input_tables.path), "line_id"
    ):
        tags_by_token[row["token"]].add(
            (row["word_tag"], row["tag_source"], row["entity_type"])
        )
    for tag, entity_type in zip(templates, ["person", "place", "organisation"]):
        assert set().union(*(tags_by_token[name] for name in names[tag][:30])) == {
            (tag, "lexicon", entity_type)
        }
        assert set().union(*(tags_by_token[name] for name in names[tag][30:])) == {
            (tag, "context", entity_type)
        }
    assert tags_by_token[make_han_word(2000, 3)] == {("nr", "cue", "person")}
    assert tags_by_token["2024"] == {("m", "numeral", None)}


def test_rare_words_are_not_misclassified_as_frequent_particles(spark):
    rng = random.Random(3)
    nouns = [make_han_word(2 * n, 2) for n in range(600)]
    particles = [make_han_word(2000 + 2 * n, 2) for n in range(6)]
    held_out = set(nouns[::10])
    texts = [(n, rng.choices(nouns + particles * 60, k=20)) for n in range(200)] + [
        (200, [])
    ]
    entries = [(word, 5, None if word in held_out else "n") for word in nouns]
    entries += [(word, 300, "u") for word in particles]
    tagged = tagging.tag_in_context(
        spark.createDataFrame(texts, "doc_id long, tokens array<string>"),
        spark.createDataFrame(entries, "term string, freq long, word_tag string"),
        cues={},
    )
    predicted_tags = [
        row["word_tag"]
        for row in collect_records(tagged, "doc_id")
        if row["token"] in held_out
    ]
    assert predicted_tags.count("n") >= 0.95 * len(predicted_tags) > 0


def test_frequent_term_estimates(spark, tables):
    counts = Counter(
        term for doc in plain.review_terms(tables).values() for term in doc
    )
    stop_words = {word.lower() for word in plain.stop_words(tables, "general")}
    total = counts.total()
    rows = collect_rows(features.approx_frequent_terms(spark, tables.path))
    assert {row[0] for row in rows} >= {
        term for term, n in counts.items() if n >= 0.002 * total
    }
    for term, estimate, n_total, is_stop_word in rows:
        assert (
            counts[term] >= 0.001 * total
            and abs(estimate - counts[term]) <= 0.0005 * total
        )
        assert (n_total, is_stop_word) == (total, term in stop_words)


def test_tagger_deduplicates_training_words_and_bigrams(spark):
    texts = [(n, ["the", " ", "cat", "Zub", "."]) for n in range(50)] + [(50, None)]
    entries = [("the", 9, "u"), ("cat", 5, "n"), ("hat", 5, "n")]
    examples, bigrams = tagging._lexicon_examples(
        spark.createDataFrame(texts, "doc_id long, tokens array<string>"),
        spark.createDataFrame(entries, "term string, freq long, word_tag string"),
    )
    assert_rows(
        examples.select("token", "tag"), [("the", "u"), ("cat", "n"), (".", "w")]
    )
    assert collect_rows(bigrams.select("n")) == [(50,)] * 4
    expected = [(0, "0:the", "n", 1), (1, "1:cat", "u", 1), (1, "1:Zub", "n", 1)]
    assert_rows(tagging._neighbor_counts(bigrams.union(bigrams)), expected)


def test_distinct_bigrams_are_counted_without_deduplication_shuffle(spark, capsys):
    rows = [
        ("the", "cat", "u", "n", 7),
        ("the", "hat", "u", "n", 2),
        ("hat", None, "n", None, 2),
    ]
    counts = tagging._neighbor_counts(
        spark.createDataFrame(rows, tagging.BIGRAM_COLUMNS), may_repeat=False
    )
    assert not any(
        "word_after" in columns for columns in shuffled_columns(counts, capsys)
    )
    assert_rows(
        counts, [(0, "0:the", "n", 2), (1, "1:cat", "u", 1), (1, "1:hat", "u", 1)]
    )
