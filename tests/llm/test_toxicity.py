"""Tests for toxicity scoring and lexicon training. The insults are synthetic; some are deliberately obfuscated."""

import random
import zlib

import pytest

from playmart.llm import queries, recipe
from playmart.llm.toxicity import (
    ENGLISH_LEXICON,
    THRESHOLD,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    toxicity_score,
)
from playmart.llm.toxicity_training import learn_lexicon
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs_from_texts,
    replace_random_words,
    generate_text,
    make_docs_from_rows,
)
from tests.support import to_multiset


def compute_toxicity_scores(spark, *texts, lexicon=ENGLISH_LEXICON):
    return [
        row[1]
        for row in collect_sorted_by_id(
            make_docs_from_texts(spark, *texts).select(
                "doc_id", toxicity_score("text", lexicon)
            )
        )
    ]


def find_matched_terms(text):
    return [
        list(ENGLISH_LEXICON.weights)[term_index]
        for term_index in LexiconMatcher(ENGLISH_LEXICON).densities(text)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text", ["IDIOT!!!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "id​iot", "id!ot", "idiot$$$"]
)
def test_matches_obfuscated_terms(text):
    assert find_matched_terms(f"an {text} it is") == ["idiot"]


def test_matcher_handles_phrases_stems_word_boundaries_and_exceptions():
    insults = ["shut up", "stupid", "loser", "worthless", "cretin*"]
    assert find_matched_terms("Shut\n up, $tupid 1oser, worthle$$ cretins") == insults
    assert find_matched_terms("an oxymoron, closer, idiomatic, 105312") == []
    assert find_matched_terms("idiot-proof garbage collection in the trash can") == []
    assert find_matched_terms("the trash can is full of trash") == ["trash"]
    assert (
        LexiconMatcher(Lexicon({"sos": 1})).densities("505 $505")
        == LexiconMatcher(Lexicon({})).densities("a")
        == {}
    )


def test_matcher_handles_strikethrough_and_scripts_without_spaces():
    assert (
        find_matched_terms("an " + "".join(f"{letter}\u0336" for letter in "idiot"))
        == find_matched_terms("你是idiot吗")
        == ["idiot"]
    )
    matcher = LexiconMatcher(Lexicon({"傻瓜": 2, "バカ": 2}, exceptions=["傻瓜相机"]))
    assert [
        list(matcher.densities(text))
        for text in ("你是个傻瓜吧", "このバカが", "我买了傻瓜相机")
    ] == [[0], [1], []]


def test_scores_are_length_normalized_and_cover_full_text(spark):
    long_text = generate_text(1, 200_000)
    short_score, diluted_score, toxic_suffix_score, *benign_scores = (
        compute_toxicity_scores(
            spark,
            "you idiot",
            f"{long_text} idiot",
            long_text + " moron" * 2000,
            None,
            "",
            "good day",
        )
    )
    assert (
        min(short_score, toxic_suffix_score)
        > THRESHOLD
        > diluted_score
        > max(benign_scores)
        == min(benign_scores)
        > 0
    )


def test_drops_toxic_rows_and_preserves_others(spark):
    expected_rows = [(1, None), (None, "fine"), (2, "fine"), (2, "fine")]
    assert to_multiset(
        drop_toxic(
            make_docs_from_rows(spark, (2, "moron"), (None, "scum"), *expected_rows)
        )
    ) == to_multiset(make_docs_from_rows(spark, *expected_rows))
    assert drop_toxic(make_docs_from_texts(spark)).isEmpty()


def test_learns_stems_but_not_benign_words_from_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(i, 60)} zorgh{'abcdefgh'[i % 8]} zorgh{'abcde'[i % 5]}"
        for i in range(40)
    ]
    toxic_texts += [
        f"{replace_random_words(toxic_texts[0][:-14], i, 1)} zorgha zorghb weather"
        for i in range(150)
    ]
    texts = toxic_texts + [
        generate_text(100 + i, 60) + " weather" * (i < 20) for i in range(800)
    ]
    labels_df = make_labels_df(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    lexicon = learn_lexicon(make_docs_from_texts(spark, *texts), labels_df)
    unseen_term_score, seed_term_score, benign_score = compute_toxicity_scores(
        spark, "zorghx and zorghy", "you idiot", "fine weather", lexicon=lexicon
    )
    assert min(unseen_term_score, seed_term_score) > THRESHOLD > benign_score


def test_near_duplicates_of_long_toxic_text_count_as_one_example(spark):
    long_text = generate_text("long", 2600)
    assert len(set(long_text.split())) > 2000
    toxic_texts = [
        replace_random_words(long_text, i, 3) + " moron" * 20 for i in range(300)
    ]
    toxic_texts += [f"{generate_text(i, 60)} zorgh" for i in range(20)]
    texts = toxic_texts + [generate_text(100 + i, 60) for i in range(400)]
    labels_df = make_labels_df(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    lexicon = learn_lexicon(make_docs_from_texts(spark, *texts), labels_df)
    toxic_score, benign_score = compute_toxicity_scores(
        spark, "you zorgh", long_text, lexicon=lexicon
    )
    assert toxic_score > THRESHOLD > benign_score
    assert not {word for word in long_text.split() if len(word) > 3} & set(
        lexicon.weights
    )


def test_learned_lexicon_size_is_not_capped(spark):
    insults = sorted({f"z{word}" for word in generate_text("insults", 3000).split()})
    assert len(insults) > 2000
    toxic_texts = [
        " ".join(random.Random(i).sample(insults, len(insults))) for i in range(8)
    ]
    texts = toxic_texts + [generate_text(i, 60) for i in range(200)]
    labels_df = make_labels_df(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    assert not set(insults) - set(
        learn_lexicon(make_docs_from_texts(spark, *texts), labels_df).weights
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (0, 0), (1, None), (None, 0)]])
def test_returns_seed_lexicon_when_a_class_is_missing(spark, labels):
    assert (
        learn_lexicon(
            make_docs_from_texts(spark, "a", "b"), make_labels_df(spark, labels)
        )
        == ENGLISH_LEXICON
    )


def test_returns_seed_lexicon_when_examples_have_no_words(spark):
    assert (
        learn_lexicon(
            make_docs_from_texts(spark, None, ""),
            make_labels_df(spark, [(0, 1), (1, 0)]),
        )
        == ENGLISH_LEXICON
    )


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.75), ("sf0.1", 0.95)])
def test_held_out_precision_and_recall(spark, data_root, size, least):
    data_dir = str(data_root / size)
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        recipe.read_table(spark, data_dir, "labels"), "doc_id"
    )
    scores_df = scores_df.toPandas()
    assert scores_df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores_df.doc_id
    ]
    held_out_pdf = scores_df[scores_df.held_out]
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() >= least
    # Text corruption removed every insult from 5% of the documents labelled toxic, so no scorer can detect them.
    toxic_pdf = held_out_pdf[held_out_pdf.toxic == 1]
    assert (
        toxic_pdf[toxic_pdf.quality == 1].predicted.mean() >= least
        and toxic_pdf.predicted.mean() >= 0.95 * least
    )
