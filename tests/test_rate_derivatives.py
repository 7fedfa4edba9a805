"""Test the peak memory usage of one derivative evaluation on a large shard."""

import tracemalloc

from herdstats.fitting.rate_model import OpenDeathModel
from herdstats.fitting.shards import Shard
from herdstats.models import MULTISTATE
from tests.made_up_shards import rate_row


def test_derivatives_do_not_copy_weights_per_intercept():
    model = OpenDeathModel(
        MULTISTATE,
        Shard(rate_row(MULTISTATE, "feSex_mreTime_dreSpace_wsi", 300, 1, n_shards=2)),
    )
    tracemalloc.start()
    model.derivatives(model.unknowns["start"])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 16 * model.counts.nbytes
