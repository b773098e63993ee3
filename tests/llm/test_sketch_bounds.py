"""The sketch tests that come before the exact comparison let nearly all pairs at the threshold through."""

import math

import pytest

from moodweave.llm import near_duplicates


@pytest.mark.parametrize("percent", [80, 85])
def test_sketches_miss_few_pairs_at_the_threshold(spark, percent):
    def kept(test, differ):
        """Whether a pair passes whose sketches differ in that many tokens."""
        words = [(1 << min(64, max(0, differ - 64 * i))) - 1 for i in range(16)]
        sides = [[0] * 16, [w - (1 << 64) if w >> 63 else w for w in words[:8]] + [0] * 8]
        columns = ", ".join(["component int", "n_shingles int", *(f"s{i} bigint" for i in range(16))])
        a, b = (spark.createDataFrame([(i, 100, *side)], columns).alias(name) for i, (name, side) in enumerate(zip("ab", sides)))
        return a.crossJoin(b).where(test(percent)).count() == 1

    for test, tokens, share in [(near_duplicates._alike, 512, (1 + 3 * percent / 100) / 4),
                                (near_duplicates._maybe_alike, 256, (1 + percent / 100) / 2)]:
        chances = [math.comb(tokens, k) * share ** k * (1 - share) ** (tokens - k) for k in range(tokens + 1)]
        # The fewest agreeing tokens that more than one pair in a million doesn't exceed.
        least = next(k for k in range(tokens) if sum(chances[:k + 1]) > 1e-6)
        assert kept(test, tokens - least) and not kept(test, tokens // 2)
