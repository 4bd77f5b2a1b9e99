from tablewright.functions.text import parse_json_repaired


def test_only_one_whole_object_is_valid(spark):
    # made up for the test: trailing text, repeated names, two objects, damage
    texts = ['{"channel":"web"}', '{"channel":"web"}}', '{"channel":"web","channel":"app"}', '{"a":1},{"a":2}', '{"channel":"web"}#', "[1]", "", None, '{"channel":"web"}]', '{"a":1}],[{"a":2}', '{"a":1} x', '{"channel":"web","note":"{}]"}']
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    parsed = df.select("k", parse_json_repaired("t", "channel string").alias("p")).orderBy("k")
    assert [r.p.repaired for r in parsed.collect()] == [False, True, False, True, True, True, True, False, True, True, True, False]
    assert [r.p.parse_ok for r in parsed.collect()][:3] == [True, False, True]  # a second brace is not repaired
