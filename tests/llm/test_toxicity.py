"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

from __future__ import annotations

from itertools import product
from math import prod

import pytest

from tenantry.llm import queries
from tenantry.llm.deobfuscation import Deobfuscator, build_lattice
from tenantry.llm.text import TextBatch
from tenantry.llm.toxicity import ToxicityModel, score_toxicity
from tests.helpers import collect_by_key, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_labels_df, generate_text

INSULTS = ["idiot", "stupid", "worthless", "loser", "dümmling"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!d!0t!": "idiot!",
    "i d i o t": "idiot",
    "I.D.I.O.T": "idiot",
    "$tup1d": "stupid",
    "stuuuuupid": "stupid",
    "st*pid": "stupid",
    "5-t-u-p-1-d": "stupid",
    "w0rthle$$": "worthless",
    "worthlesssss,": "worthless,",
    "l 0 s 3 r": "loser",
    "10ser": "loser",
    "düüümmmml1ng": "dümmling",
    "s t u p i d l o s e r": "stupid loser",
    "stuupid": "stupid",
    "iddiot": "idiot",
    "Worrthlless,": "worthless,",
    "i. d. i. o. t": "idiot",
    "i  d  i  o  t": "idiot",
    "l - 0 - s - 3 - r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    insults = {seed: INSULTS[seed // 8 % 5] for seed in range(0, 800, 8)}
    texts = [
        f"{generate_text(seed, 30)} {insults.get(seed, '')} {generate_text(seed + 1000, 30)}"
        for seed in range(800)
    ]
    labels_df = make_labels_df(
        spark, "toxic", [(seed, int(seed in insults)) for seed in range(800)]
    )
    return ToxicityModel.fit(documents(spark, texts), labels_df, max_training_rows=600)


@pytest.fixture(scope="module")
def restorer(model):
    return Deobfuscator(model.characters.value)


@pytest.mark.parametrize("written", OBFUSCATIONS)
def test_restores_obfuscated_words(restorer, written):
    texts, restored_counts = restorer.restore(
        TextBatch(["", f"You {written} there", written])
    )
    assert texts == ["", f"You {OBFUSCATIONS[written]} there", OBFUSCATIONS[written]]
    assert restored_counts.tolist() == [0, 1, 1]


def test_plain_text_is_unchanged(restorer):
    texts = [generate_text(5000, 500), "In 2024, 15 of 300 paid $40!! Wow*** 1 2 3"]
    assert restorer.restore(TextBatch(texts))[0] == texts


def test_valid_double_letters_and_isolated_letters_are_unchanged(restorer):
    texts = ["Worthless Dümmling", "A.\nB.\nC.", "I. D.", "I. O."]
    assert restorer.restore(TextBatch(texts))[0] == texts


def test_restore_matches_decode_for_doubled_letters(restorer):
    words = [*INSULTS, *generate_text(5001, 100).lower().replace(".", "").split()]
    doubled = [word[: i + 1] + word[i:] for word in words for i in range(len(word))]
    assert restorer.restore(TextBatch(doubled))[0] == [
        restorer.decode(word) for word in doubled
    ]


@pytest.mark.parametrize("written", ["1d10t", "b*l-l4", "w0rthle$$", "x1 1 9!"])
def test_viterbi_finds_minimum_cost_path(restorer, written):
    def path_cost(path):
        return (
            sum(step[1] for step in path)
            + restorer.advance(" ", "".join(step[0] for step in path) + " ")[1]
        )

    assert restorer.decode(written) == "".join(
        step[0] for step in min(product(*build_lattice(written)), key=path_cost)
    )


def test_detects_unseen_obfuscations_in_long_texts(spark, model):
    toxic = [
        f"{generate_text(seed, 3000)} such {obfuscated} indeed"
        for seed, obfuscated in enumerate(OBFUSCATIONS, 2000)
    ]
    clean = [generate_text(seed, 3000) for seed in range(3000, 3050)]
    scores = collect_by_key(
        model.score(documents(spark, toxic + clean)), "doc_id", "score"
    )
    assert [score >= 0.3 for score in scores.values()] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_scores_match_reference_noisy_or_with_many_toxic_terms(spark):
    words = ["".join(letters) for letters in product("bdfgk", "aeiou", "lmnr")]
    examples = (
        [(words[10:], 1)] * 6
        + [(words[:10], 1)] * 9
        + [(words[:10], 0)]
        + [(["the"], 0)] * 79
        + [(["the"], 1)]
    )
    base_rate = 16.1 / 97
    labels_by_word = {
        word: [label for tokens, label in examples if word in tokens] for word in words
    }
    word_probs, leak = {
        word: (sum(labels) - base_rate * len(labels)) / (len(labels) + 1)
        for word, labels in labels_by_word.items()
    }, base_rate

    def score(tokens):
        return 1 - (1 - leak) * prod(1 - word_probs.get(word, 0) for word in tokens)

    for _ in range(300):
        weighted_positives = [
            (tokens, 1 / score(tokens)) for tokens, label in examples if label
        ]
        expected_counts = {
            word: word_probs[word]
            * sum(weight for tokens, weight in weighted_positives if word in tokens)
            for word in words
        }
        word_probs = {
            word: expected_counts[word] / (len(labels_by_word[word]) + 2)
            for word in words
        }
        leak = (leak * sum(weight for _, weight in weighted_positives) + 0.1) / 97

    docs_df = documents(spark, [" ".join(tokens) for tokens, _ in examples])
    fitted_model = ToxicityModel.fit(
        docs_df,
        make_labels_df(
            spark,
            "toxic",
            [(doc_id, example[1]) for doc_id, example in enumerate(examples)],
        ),
    )
    test_inputs = [[word] for word in words] + [words[10:], words[3:6], ["the"]]
    scores = collect_by_key(
        fitted_model.score(
            documents(spark, [" ".join(tokens) for tokens in test_inputs])
        ),
        "doc_id",
        "score",
    )
    assert list(scores.values()) == pytest.approx(list(map(score, test_inputs)))


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        values(labeled_scores_df.where("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = make_labels_df(
        spark,
        "toxic",
        [(1, 1), (2, None), (4, 0), (4, 0), (5, 0), (5, 1), (None, 1), (7, 0), (99, 1)],
    )
    scores = values(score_toxicity(odd_docs, labels_df), "score")
    assert scores == pytest.approx([1.1 / 4] * len(EDGE_CASE_ROWS))


def test_handles_empty_labels_and_documents(spark, no_docs):
    empty_labels_df = make_labels_df(spark, "toxic", [])
    assert values(
        score_toxicity(documents(spark, ["text", None]), empty_labels_df), "score"
    ) == pytest.approx([0.1, 0.1])
    assert score_toxicity(no_docs, empty_labels_df).count() == 0
