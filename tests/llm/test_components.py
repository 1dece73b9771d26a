import itertools
import random

from tastegraph.llm.components import connected_components
from tastegraph.session import settings
from tastegraph.sources.tables import create_small_dataframe
from tests.llm.corpus import reference_connected_components
from tests.support import LARGE_SCALE_CONF, collect_as_dict


def test_labels_long_chain_large_star_and_isolated_pairs_across_partitions(spark):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    edges = [
        *itertools.pairwise(ids[:1000]),
        *((ids[1000], leaf) for leaf in ids[1000:2500]),
    ]
    edges += [*zip(ids[2500::2], ids[2501::2])] * 2
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(7)
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_as_dict(connected_components(edges_df), "id", "component_id")
    assert actual == {
        node: component_id
        for node, component_id in reference_connected_components(ids, edges).items()
        if node != component_id
    }
