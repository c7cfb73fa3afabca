"""Keys of the star schema that match no dimension row, or several, are reported."""

from __future__ import annotations

import pytest

from cargolens.plans import star
from cargolens.sources.readers import read_order_lines, read_product_catalog


def test_unmatched_and_repeated_keys_are_reported(spark, odd):
    lines = read_order_lines(spark, odd)
    facts, tables = star.line_facts(lines), star.dimensions(lines, read_product_catalog(spark, odd))
    star.check_keys(facts, tables)
    for broken in (tables["dim_place"].limit(1), tables["dim_place"].union(tables["dim_place"])):
        with pytest.raises(ValueError, match="place_id"):
            star.check_keys(facts, tables | {"dim_place": broken})
