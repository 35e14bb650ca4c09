"""Tests that fitted sampling rates meet the domain targets as closely as the rate bounds allow."""

import numpy as np
import pytest

from halfstar.llm import queries
from halfstar.llm.mixing import fit_rates, mix_corpus, compute_mixing_rates
from halfstar.llm.tables import DOMAIN_WEIGHTS, read_domains
from halfstar.session import create_local_dataframe
from tests.llm.samples import EDGE_CASE_DOCUMENTS, count_ids

MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"


def test_domain_mixing_classifies_documents_and_matches_target_weights(
    spark, corpus_dir
):
    rates_df = queries.domain_mixing(spark, corpus_dir).join(
        read_domains(spark, corpus_dir), "doc_id", "left"
    )
    rates_pdf = rates_df.toArrow().to_pandas()
    posteriors = rates_pdf[[f"p_{domain}" for domain in DOMAIN_WEIGHTS]]
    assert (posteriors.idxmax(axis=1) == "p_" + rates_pdf.domain)[
        rates_pdf.domain.notna()
    ].mean() > 0.95
    for column, tolerance in (("rate", 0.001), ("copies", 0.03)):
        totals = (rates_pdf[column] * rates_pdf.n_tokens) @ posteriors
        assert list(totals / totals.sum()) == pytest.approx(
            list(DOMAIN_WEIGHTS.values()), abs=tolerance
        )
    assert (rates_pdf.rate >= 0).all() and (
        (rates_pdf.copies - rates_pdf.rate).abs() < 1
    ).all()


def test_fit_rates_meets_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([2, 1, 0.5], 400)
    memberships = create_local_dataframe(
        spark, zip(tokens.tolist(), posteriors.tolist()), MEMBERSHIP_SCHEMA
    ).coalesce(2)
    rates = fit_rates(memberships, [7, 6, 7], total_tokens=50_000).rates(posteriors)
    assert rates * tokens @ posteriors == pytest.approx(
        [17_500, 15_000, 17_500], rel=0.005
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_fit_rates_respects_bounds_with_rare_or_missing_domains(spark):
    memberships = create_local_dataframe(
        spark, [(900, [1.0, 0.0, 0.0]), (100, [0.0, 1.0, 0.0])], MEMBERSHIP_SCHEMA
    )
    rate_model = fit_rates(memberships, [1, 1, 1], total_tokens=1350, max_rate=2)
    assert rate_model.rates(np.eye(3)[:2]) == pytest.approx([0.5, 2])
    with pytest.raises(ValueError):
        fit_rates(memberships, [1, -1, 1])


def test_edge_case_documents_are_sampled_according_to_copy_counts(spark, odd_docs):
    labels = [
        (5, "a"),
        (6, "a"),
        (6, "b"),
        (9, "b"),
        (None, "a"),
        (4, None),
        (8, "other"),
        (1, "b"),
    ]
    mixing_args = (
        create_local_dataframe(spark, labels, "doc_id long, domain string"),
        {"a": 1, "b": 1},
        400_000,
    )
    rate_rows = compute_mixing_rates(odd_docs, *mixing_args).drop("text").collect()
    assert count_ids(rate_rows) == count_ids(EDGE_CASE_DOCUMENTS)
    assert all(row.rate == row.copies == 0 for row in rate_rows if not row.n_tokens)
    mixed_df = mix_corpus(odd_docs, *mixing_args)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert count_ids(mixed_df.select("doc_id").collect()) == count_ids(
        row for row in rate_rows for _ in range(row.copies)
    )
    assert mix_corpus(odd_docs.limit(0), *mixing_args).collect() == []
