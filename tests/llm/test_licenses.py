import random
import re

import pytest

from playmart.llm import queries, sql
from playmart.llm.license_templates import NOTICES, TEMPLATES
from playmart.llm.licenses import find_licenses, label_licenses
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs_from_texts,
    replace_random_words,
    generate_text,
    make_docs_from_rows,
)
from tests.support import arrow_to_multiset, to_multiset, get_physical_plan, run_sql


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def match_blocks_brute_force(doc_id, text, percent):
    words = tokenize_words(text)
    for template_no, template in enumerate(TEMPLATES):
        template_words = tokenize_words(template.text)
        stride = 1 if template.verbatim else 1 << (len(template_words) - 1).bit_length()
        for start in range(0, len(words), stride):
            overlap = len(set(template_words) & set(words[start : start + 2 * stride]))
            if (
                template.verbatim
                and words[start : start + len(template_words)] == template_words
            ):
                yield doc_id, template_no, start, 1.0
            elif not template.verbatim and 100 * overlap >= percent * len(
                set(template_words)
            ):
                yield doc_id, template_no, start, overlap / len(set(template_words))


@pytest.mark.parametrize("percent", [60, 80])
def test_filtered_search_matches_brute_force(spark, percent):
    rng = random.Random(1)

    def generate_passage():
        text = rng.choice(TEMPLATES).text
        num_replacements = rng.randrange(len(text.split()) // 3 + 1)
        return f"{replace_random_words(text, rng.random(), num_replacements)} {generate_text(rng.random(), rng.randrange(60))}"

    texts = [
        "\n".join(generate_passage() for _ in range(rng.randrange(70)))
        for _ in range(25)
    ]
    texts += [
        f"{generate_text(0, num_words)} GNU General\nPublic License"
        for num_words in range(1018, 1026)
    ]
    expected = [
        match
        for doc_id, text in enumerate(texts)
        for match in match_blocks_brute_force(doc_id, text, percent)
    ]
    matches_df = find_licenses(make_docs_from_texts(spark, *texts), percent=percent)
    assert (
        sorted(
            to_multiset(
                matches_df, "doc_id", "template_no", "start_word", "containment"
            ).elements()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    multi_license_text = (
        "MIT-license, é mit LICENSE; apache license. All rights reserved"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "license mit, émit license"),
        (4, replace_random_words(NOTICES[3].text, 1, 2)),
    ]
    labelled_df = label_licenses(
        make_docs_from_rows(
            spark,
            *rows,
            (5, "x " * 400_000 + "mit license"),
            *[(None, multi_license_text)] * 2,
        )
    )
    assert collect_sorted_by_id(labelled_df) == [
        *[(None, 10, 3, 0, 5, ["apache", "mit"], ["apache", "mit", "reserved"], 1.0)]
        * 2,
        *[
            (doc_id, num_words, 0, None, None, [], [], 0.0)
            for doc_id, num_words in ((1, 0), (2, 0), (3, 4))
        ],
        (4, 21, 0, None, None, [], ["bsd"], pytest.approx(0.9, abs=0.06)),
        (5, 400_002, 1, 400_000, 400_000, ["mit"], ["mit"], 1.0),
    ]
    assert "Python" not in get_physical_plan(labelled_df)
    assert label_licenses(make_docs_from_texts(spark)).isEmpty()


def test_detects_notice_excerpts_without_license_name_or_opening(spark):
    excerpts = {
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.": "mit",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited "
        "to the warranties of merchantability, fitness for a particular purpose and noninfringement.": "mit",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.": "bsd",
        "3. Neither the name of the University nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.": "bsd",
        "3. This notice may not be removed or altered from any source distribution.": "zlib",
    }
    labelled_rows = collect_sorted_by_id(
        label_licenses(
            make_docs_from_texts(
                spark,
                *[
                    f"{generate_text(1, 50)} {excerpt} {generate_text(2, 50)}"
                    for excerpt in excerpts
                ],
            )
        )
    )
    assert [row.labels for row in labelled_rows] == [
        [label] for label in excerpts.values()
    ]
    assert all(row.score >= 0.8 and row.n_base == 0 for row in labelled_rows)


def test_full_notice_gets_only_its_own_label(spark):
    labels = [notice.label for notice in NOTICES]
    full_notices = [
        ". ".join(t.text for t in TEMPLATES if t.label == label and not t.verbatim)
        for label in labels
    ]
    texts = [
        f"{generate_text(1, word_offset)} {notice_text}"
        for word_offset in range(0, 64, 4)
        for notice_text in full_notices
    ]
    assert [
        row.labels
        for row in collect_sorted_by_id(
            label_licenses(make_docs_from_texts(spark, *texts))
        )
    ] == [[label] for label in labels] * 16


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.COMMON_LICENSE_NAMES_SQL, sample_dir)
    assert to_multiset(
        queries.license_scan(spark, sample_dir), *expected.column_names
    ) == arrow_to_multiset(expected)
