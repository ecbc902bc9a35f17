"""Test the Kneser-Ney model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from claimsift.llm.language_model import KneserNey
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    inject_task_failures,
    make_edge_case_rows,
    reference_split_words,
    make_words,
)

START, END = object(), object()


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(round(k - (k + 1) * scale * n[k + 1] / n[k], 4) for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text):
        tokens = (
            [START] * (self.order - 1)
            + reference_split_words(text, fold_case=True)
            + [END]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )


def phrased(number):
    """Generate text from fixed phrases with Pareto-distributed frequencies, seeded by ``number``."""
    rng = random.Random(number)
    phrases = [
        make_words(3, int(rng.paretovariate(0.4))) for _ in range(rng.randrange(25))
    ]
    return " ".join(word for phrase in phrases for word in phrase).capitalize()


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, output_dir, order):
    train_rows = [
        (doc_id, phrased(doc_id)) for doc_id in range(400)
    ] + make_edge_case_rows()
    eval_rows = train_rows[380:] + [
        (doc_id, phrased(doc_id)) for doc_id in range(400, 440)
    ]
    reference = ReferenceNgramModel([text for _, text in train_rows], order)
    token_counts = Counter(
        ngram[-1] for _, text in train_rows for ngram in reference.grams(text)
    )
    trained = KneserNey.train(documents(spark, train_rows), output_dir, order)
    model = KneserNey.load(spark, output_dir)
    assert model == trained and (model.tokens, model.vocabulary) == (
        token_counts.total(),
        len(token_counts),
    )

    def expected_row(doc_id, text):
        ngrams = reference.grams(text)
        smoothed_total = token_counts.total() + len(token_counts) + 1
        unigram_score = sum(
            math.log10((token_counts[ngram[-1]] + 1) / smoothed_total)
            for ngram in ngrams
        )
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        num_in_vocab = sum(ngram[-1] in token_counts for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            num_in_vocab,
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )

    assert_same_rows(
        collect_rows(model.score(documents(spark, eval_rows))),
        [expected_row(*row) for row in eval_rows],
    )
    context = reference.grams(phrased(1))[5][:-1]
    next_word_probs = [
        reference.probability((*context, word)) for word in [*token_counts, "unknown"]
    ]
    assert sum(next_word_probs) == pytest.approx(1)


def test_held_out_text_has_lower_perplexity_than_shuffled_after_task_failures(
    spark, output_dir
):
    train_df = documents(spark, [(doc_id, phrased(doc_id)) for doc_id in range(300)])
    model = KneserNey.train(inject_task_failures(train_df.coalesce(1)), output_dir)
    words = " ".join(map(phrased, range(300, 310))).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    perplexity = dict(
        collect_rows(model.score(documents(spark, rows)), "doc_id", "perplexity")
    )
    assert model.tokens == sum(
        len(phrased(doc_id).split()) + 1 for doc_id in range(300)
    )
    assert 5 * perplexity[1] < perplexity[2]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, output_dir):
    model = KneserNey.train(documents(spark, []), output_dir)
    assert collect_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
