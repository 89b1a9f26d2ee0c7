import re

from tabwright.operators.encode import FeatureArray

JIT_METHOD_SIZE_LIMIT = 8000


def test_wide_feature_array_codegen_stays_under_jit_method_size_limit(spark, capsys):
    levels = {f"c{i}": ["0", "1", "2"] for i in range(45)}
    df = spark.range(3).selectExpr(
        "id", *(f"string((id + {i}) % 3) AS c{i}" for i in range(45))
    )
    assembled_df = FeatureArray(["id"], levels).transform(df).select("features")
    assembled_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )
    expected = [
        [row_id, *((row_id + i) % 3 == level for i in range(45) for level in range(3))]
        for row_id in range(3)
    ]
    assert [row.features for row in assembled_df.collect()] == expected
