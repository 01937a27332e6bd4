import math
import re

import pytest
from tablewise.plans import messages as msg
from tests.oracle import assert_same, duck

CASES = [
    (msg.message_dedupe_query, msg.MESSAGE_DEDUPE_SQL),
    (msg.message_class_shares_query, msg.MESSAGE_CLASS_SHARES_SQL),
    (msg.message_text_stats_query, msg.MESSAGE_TEXT_STATS_SQL),
    (msg.message_length_histogram_query, msg.MESSAGE_LENGTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_message_queries_match_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def _brute_tokens(text, stops):
    if text is None:
        return []
    return [t for t in re.findall(r"[^\W_]+", text.lower()) if t not in stops]


def test_term_counts_index_is_alphabetical(spark, sf001):
    tc = msg.message_term_counts_query(spark, sf001).toPandas()
    vocab = tc[["term", "term_index"]].drop_duplicates().sort_values("term_index")
    assert list(vocab.term) == sorted(vocab.term) and list(vocab.term_index) == list(range(len(vocab)))
    assert (tc.tf > 0).all()


def test_spam_study_and_scoring(spark, sf001):
    study = {r["model"]: r for r in msg.spam_study_query(spark, sf001).collect()}
    n_test = sum(study["bernoulli"][k] for k in ["tn", "fp", "fn", "tp"])
    assert all(sum(r[k] for k in ["tn", "fp", "fn", "tp"]) == n_test for r in study.values())
    assert study["multinomial"]["accuracy"] >= 0.95 and study["bernoulli"]["accuracy"] >= 0.95
    scored = msg.message_scoring_query(spark, sf001).toPandas()
    raw = duck("SELECT msg_id, v1 FROM sms_messages", sf001).merge(scored, on="msg_id")
    agree = ((raw.v1 == "spam") == (raw.label == "Spam")).mean()
    assert len(scored) == len(raw) and agree >= 0.95
