import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np

from meterbook.llm import queries, word_contexts
from meterbook.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)
from meterbook.llm.word_classes import (
    find_best_classes,
    count_class_bigrams,
    run_exchange_clustering,
)
from tests.llm.corpus import (
    create_docs_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def compute_unigram_scores(train_texts, texts):
    """Yield (token count, known token count, add-one smoothed log10 probability) per text."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for text in texts:
        frequencies = [counts[token] for token in tokens(text)]
        yield len(frequencies), sum(map(bool, frequencies)), sum(
            log10((n + 1) / total) for n in frequencies
        )


def compute_log_likelihood(bigram_counts, word_classes, num_classes):
    class_bigrams = count_class_bigrams(bigram_counts, word_classes, num_classes)
    bigram_term, unigram_term = (
        np.sum(n * np.log(np.maximum(n, 1)))
        for n in (class_bigrams, class_bigrams.sum(1))
    )
    return bigram_term - 2 * unigram_term


def test_query_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, given_dir
):
    texts = dict(read_input_rows(given_dir, "documents", "doc_id", "text"))
    train_texts = [
        text for doc_id, text in texts.items() if crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = queries.language_model_scores(spark, given_dir).collect()
    expected = list(
        compute_unigram_scores(train_texts, (texts[row.doc_id] for row in rows))
    )
    assert np.allclose(
        [(r.n_tokens, r.n_known, r.base_score) for r in rows], expected, 1e-12
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(texts) - len(train_texts)
    assert sum(row.score > row.base_score for row in held_out) > 0.95 * len(held_out)


def test_out_of_vocabulary_text_has_highest_perplexity(spark, given_dir):
    docs_df = queries.read_table(spark, given_dir, "documents").select("doc_id", "text")
    gibberish_df = create_docs_df(
        spark, [(-1, generate_text(0, 200).replace(" ", "q q"))]
    )
    scored_df = score_texts(
        docs_df.union(gibberish_df), train_language_model(docs_df)
    ).filter("n_tokens > 50")
    assert max(scored_df.collect(), key=lambda row: row.perplexity).doc_id == -1


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(0).choice(14, 3000, p=np.arange(1, 15) / 105)
    bigram_counts = np.zeros((14, 14))
    np.add.at(bigram_counts, (sequence, np.roll(sequence, -1)), 1)
    word_classes = run_exchange_clustering(bigram_counts, 4, sweeps=50)
    for unit in range(1, 14):
        for target_class in range(1, 4):
            reassigned = np.where(np.arange(14) == unit, target_class, word_classes)
            assert (
                compute_log_likelihood(bigram_counts, reassigned, 4)
                <= compute_log_likelihood(bigram_counts, word_classes, 4) + 1e-6
            )


def test_find_best_classes_maximises_likelihood_per_word():
    rng = np.random.default_rng(0)
    sequence = np.append(np.arange(60), rng.zipf(1.3, 900) % 60)
    bigram_counts = np.zeros((60, 60))
    np.add.at(bigram_counts, (sequence, np.roll(sequence, -1)), 1)
    old_classes = np.append(0, rng.integers(1, 6, 59))
    self_loops = bigram_counts.diagonal()
    outgoing, incoming = (
        (counts - np.diag(self_loops)) @ np.eye(6)[old_classes]
        for counts in (bigram_counts, bigram_counts.T)
    )
    best_classes = find_best_classes(
        count_class_bigrams(bigram_counts, old_classes, 6),
        old_classes,
        outgoing,
        incoming,
        self_loops,
    )
    assert best_classes[0] == 0
    for word in range(1, 60):
        likelihoods = [
            compute_log_likelihood(
                bigram_counts, np.where(np.arange(60) == word, c, old_classes), 6
            )
            for c in range(6)
        ]
        assert likelihoods[best_classes[word]] >= max(likelihoods[1:]) - 1e-5


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    texts = [f"the noun{n}ing is verb{n}ing" for n in range(1000)] * 3
    model = train_language_model(
        create_docs_df(spark, enumerate(texts)), LanguageModelConfig(classes=5)
    )
    ordered_texts = [f"the noun{n}ing is verb{n}ing" for n in range(1000)]
    swapped_texts = [f"the verb{n}ing is noun{n}ing" for n in range(1000)]
    scored_df = score_texts(
        create_docs_df(spark, enumerate(ordered_texts + swapped_texts)), model
    ).orderBy("doc_id")
    scores = np.array([row.score for row in scored_df.collect()])
    assert np.ptp(scores[:1000]) < 1e-9
    assert scores[:1000].min() > scores[1000:].max() + 3


def test_scores_match_reference_computed_from_word_classes(spark, monkeypatch):
    monkeypatch.setattr(word_contexts, "_BLOCK_TOKENS", 1000)
    texts = [None, *(generate_text(n, 60) for n in range(90)), ""]
    config = LanguageModelConfig(classes=6, lexicon_words=40)
    model = train_language_model(create_docs_df(spark, enumerate(texts[:70])), config)
    bigrams = model.bigrams
    word_classes = dict(zip(bigrams.lexicon.words.to_pylist(), bigrams.class_of[1:]))
    word_classes.update(model.rare_words["word", "word_class"].collect())

    def get_transitions(text):
        words = (text or "").split()
        suffix_buckets = (
            1 + crc32(word[-3:].encode()) % config.ending_units for word in words
        )
        classes = [
            word_classes.get(w, bigrams.unseen_class[b])
            for w, b in zip(words, suffix_buckets)
        ]
        return [0, *classes], [*classes, 0]

    class_bigrams = np.zeros((6, 6))
    for text in texts[:70]:
        np.add.at(class_bigrams, get_transitions(text), 1)
    assert np.array_equal(class_bigrams, bigrams.pairs)
    counts = Counter(token for text in texts[:70] for token in tokens(text))
    class_sizes = np.bincount(list(word_classes.values()), minlength=6)
    transition_scores = bigrams.log_transitions() - np.log10(
        class_bigrams.sum(axis=1) + class_sizes + 1
    )
    log_counts = [
        sum(log10(counts[token] + 1) for token in tokens(text)) for text in texts
    ]
    expected = np.add(
        log_counts, [transition_scores[get_transitions(text)].sum() for text in texts]
    )
    scored_df = score_texts(create_docs_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert np.allclose([row.score for row in scored_df.collect()], expected, 1e-12)


def test_classes_capture_word_order_and_probabilities_are_normalised(spark):
    word_groups = [["the", "a"], ["cat", "dog", "hen"], ["runs", "naps"]]
    rng = random.Random(0)
    docs_df = create_docs_df(
        spark, [(n, " ".join(map(rng.choice, word_groups))) for n in range(2000)]
    )
    model = train_language_model(docs_df, LanguageModelConfig(classes=4))
    sentences = [
        f"{a} {b} {c}"
        for a in word_groups[0]
        for b in word_groups[1]
        for c in word_groups[2]
    ]
    scored_df = score_texts(
        create_docs_df(spark, enumerate([*sentences, "cat the naps"])), model
    )
    *sentence_probs, scrambled_prob = (
        10**row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert 0.98 < sum(sentence_probs) < 1
    assert scrambled_prob < min(sentence_probs) / 1000


def test_lexicon_lookup_and_join_give_same_scores_on_edge_cases(spark):
    train_rows = [row for row in make_edge_case_rows() if row[0] != 5]
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))

    def compute_scores(lexicon_words):
        config = LanguageModelConfig(
            classes=6, word_units=5, lexicon_words=lexicon_words
        )
        scored_df = score_texts(
            docs_df, train_language_model(create_docs_df(spark, train_rows), config)
        )
        return np.array(
            sorted(scored_df["n_tokens", "n_known", "unigram_score", "score"].collect())
        )

    join_scores = compute_scores(40)
    lookup_scores = compute_scores(1 << 18)
    expected = compute_unigram_scores(
        [text for _, text in train_rows], [text for _, text in make_edge_case_rows()]
    )
    assert np.allclose(join_scores, lookup_scores, 1e-12)
    assert np.allclose(join_scores[:, :3], sorted(expected), 1e-12)


def test_handles_empty_input(spark):
    model = train_language_model(
        create_docs_df(spark, []), LanguageModelConfig(classes=10)
    )
    assert score_texts(create_docs_df(spark, []), model).collect() == []
    row = score_texts(create_docs_df(spark, [(1, "new")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score, row.score) == (2, 0, 0, -2)
