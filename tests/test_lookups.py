"""Typed lookups from CSV files made up for the test."""

import datetime as dt

import pytest

from seamline.sources.lookups import read_lookup


def test_values_take_their_declared_types(spark, tmp_path):
    file = tmp_path / "product_models.csv"
    file.write_text("model_code,model_name,collection,launch_date,lifecycle_status,discontinued_date\nH-001,,Street,2024-02-29,core,\n")
    row, = read_lookup(spark, str(file), "product_models").collect()
    assert tuple(row) == ("H-001", None, "Street", dt.date(2024, 2, 29), "core", None)


@pytest.mark.parametrize("line", ["H,hoodie,maybe,1", "H,hoodie,true,first"])
def test_a_value_of_another_type_stops_the_load(spark, tmp_path, line):
    file = tmp_path / "product_types.csv"
    file.write_text(f"product_type_code,product_type,has_sizes,sort_order\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed|malformed"):
        read_lookup(spark, str(file), "product_types").collect()
