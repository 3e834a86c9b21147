"""Empirical Bayes estimation of each host's bad-page rate.

Rates form a hierarchy: global, public suffix, registered domain, host. Each node's rate has a beta
prior centred on its parent's rate, and its count of bad pages is binomial. The prior concentration
for each level is fitted by the method of moments. Hosts with many labels are therefore scored
mainly on their own data, while hosts with few are shrunk towards their parent's rate.
"""

import math
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from meterline.llm.stages import materialize_lookup, stored
from meterline.operators.totals import sum_columns

# Common two-label public suffixes. Pass a more complete list, of any depth, if needed.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "net.au",
        "org.au",
        "co.nz",
    ),
    *(
        "ac.jp",
        "co.jp",
        "ne.jp",
        "or.jp",
        "co.kr",
        "com.cn",
        "com.hk",
        "com.sg",
        "com.tw",
        "co.in",
    ),
    *(
        "com.ar",
        "com.br",
        "com.mx",
        "com.tr",
        "co.il",
        "co.za",
        "blogspot.com",
        "github.io",
    ),
)

_LEVELS = ["suffix", "domain", "host"]

# Prior strength as a pseudo-count of pages: minimum, maximum, and default when it cannot be fitted.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_UNFITTED_PRIOR = 10.0

_GRID_POINTS = 400


def host_reputations(
    host_counts: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each host.

    Expects one row per non-null `host`, with `labelled` and `bad` page counts, which may be 0.
    Adds `domain`, `suffix`, the posterior mean `bad_rate`, and `bad_rate_bound`, the lower credible
    bound at the given confidence. If there are no labels at all, every rate is 0.5.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    hosts = stored(
        host_counts.withColumns(_host_hierarchy(col("host"), suffixes)), "host-tallies"
    )
    labelled, bad = (
        total or 0 for total in hosts.agg(F.sum("labelled"), F.sum("bad")).first()
    )
    parents = None
    for depth in range(1, len(_LEVELS) + 1):
        level_keys = _LEVELS[:depth]
        nodes = hosts.groupBy(level_keys).agg(*sum_columns("labelled", "bad"))
        if parents is None:
            root_prior = {
                "parent_mass": lit(labelled + 2.0),
                "parent_alpha": lit(bad + 1.0),
            }
            nodes = nodes.withColumns({**root_prior, "parent_labelled": lit(labelled)})
        else:
            nodes = nodes.join(
                materialize_lookup(parents, "parent-rates"), level_keys[:-1]
            )
        nodes = _with_posterior(nodes, _prior_strength(nodes))
        parents = nodes.select(*level_keys, "mass", "alpha", "labelled").toDF(
            *level_keys, "parent_mass", "parent_alpha", "parent_labelled"
        )

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantiles(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    alpha, mass = col("alpha"), col("mass")
    return nodes.select(
        *reversed(_LEVELS),
        "labelled",
        "bad",
        (alpha / mass).alias("bad_rate"),
        lower_bound(alpha, mass - alpha).alias("bad_rate_bound"),
    )


def beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by integrating the density in logit space, where it is smooth."""
    alpha, beta = alpha[:, None], beta[:, None]
    logit_std = np.sqrt(1 / alpha + 1 / beta)
    # The grid is dense near the mode and increasingly coarse in the exponential tails.
    step = np.minimum(logit_std, 1)
    half_width = np.arcsinh((10 * logit_std + 30 * logit_std**2) / step)
    logits = np.log(alpha / beta) + step * np.sinh(
        half_width * np.linspace(-1, 1, _GRID_POINTS)
    )
    midpoints = (logits[:, 1:] + logits[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(1, keepdims=True, initial=-math.inf))
    masses *= np.diff(logits)
    excess = masses.cumsum(1) - probability * masses.sum(1, keepdims=True)
    cell = np.arange(len(alpha)), (excess >= 0).argmax(1)
    logit = logits[:, 1:][cell] - np.diff(logits)[cell] * excess[cell] / masses[cell]
    return np.exp(-np.logaddexp(0, -logit))


def _host_hierarchy(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Derive the registered `domain` and public `suffix`, ignoring user info and port.

    An IP address is treated as its own domain, with an empty suffix.
    """
    hostname = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    is_ip = hostname.rlike(r"^(\[.*]|[\d.]*)\z")
    domain = substring_index(hostname, ".", -2)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_known_suffix = substring_index(hostname, ".", -num_labels).isin(
            list(suffixes)
        )
        domain = when(
            has_known_suffix, substring_index(hostname, ".", -num_labels - 1)
        ).otherwise(domain)
    return {
        "domain": when(is_ip, hostname).otherwise(domain),
        "suffix": when(is_ip, "").otherwise(regexp_replace(domain, r"^[^.]*\.", "")),
    }


def _prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta-binomial concentration from the dispersion of nodes around their parents.

    With intraclass correlation r, the expected squared deviation of a node with n pages is
    `1 + (n - 1) * r` times the binomial variance. A node that holds all of its parent's pages
    cannot deviate, so each is weighted by the fraction of pages held by its siblings. One standard
    error is added to r, because too strong a prior would make the bounds overconfident.
    """
    parent_rate = col("parent_alpha") / col("parent_mass")
    num_pages = col("labelled")
    observed_var = (col("bad") - num_pages * parent_rate) ** 2 / num_pages
    binomial_var = (
        parent_rate * (1 - parent_rate) * (1 - num_pages / col("parent_labelled"))
    )
    informative_nodes = nodes.filter("labelled > 0 AND labelled < parent_labelled")
    excess_var = F.sum(observed_var - binomial_var) + sqrt(2 * F.sum(binomial_var**2))
    excess_var, scale = informative_nodes.agg(
        excess_var, F.sum(binomial_var * (num_pages - 1))
    ).first()
    if not scale:
        return _UNFITTED_PRIOR
    if excess_var <= 0:
        return _STRONGEST_PRIOR
    return min(max(round(scale / excess_var - 1, 6), _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _with_posterior(nodes: DataFrame, prior_strength: float) -> DataFrame:
    """Add the posterior parameters `alpha` and `mass` (alpha + beta).

    Each node's counts are first subtracted from its parent's to avoid double counting. The prior
    is then weakened to account for the uncertainty in the parent's rate.
    """
    leave_one_out_mass = col("parent_mass") - col("labelled")
    prior_rate = (col("parent_alpha") - col("bad")) / leave_one_out_mass
    prior_mass = (
        prior_strength * leave_one_out_mass / (prior_strength + leave_one_out_mass + 1)
    )
    return nodes.withColumns(
        {
            "alpha": prior_mass * prior_rate + col("bad"),
            "mass": prior_mass + col("labelled"),
        }
    )
