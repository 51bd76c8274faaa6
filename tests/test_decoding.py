from pyspark.sql import functions as F

from storepulse.functions.events import EVENT_FIELDS, decode_lines, is_event, parse_event_time
from storepulse.operators.windows import stream_events

from plain_python import decode, event_ms

# Made-up lines for the test, covering the defects the collectors deliver.
LINES = [
    '{"event_id":"e1","event_type":"click","event_time":"2025-06-01T10:00:00.123Z","product_id":"p1","category":"books"}',
    "",
    "null",
    "{}",
    "42",
    "[1]",
    "true",
    '{"event_id":"e2","event_type":"click"',
    '{"event_id":"e3"} trailing',
    '{"event_id":"e4"}}',
    '{"event_id":"e5"},',
    '{"event_id":"e6"}]',
    "{'event_id':'e7'}",
    '{"event_id" : "e8" , "product_id" : "p"}',
    '{"event_id":"e9","product_id":7}',
    '{"event_id":"e10","product_id":""}',
    '{"event_id":"e11","product_id":"a","product_id":"b"}',
    '{"ctx":{"product_id":"nested"},"event_id":"e12","product_id":"top"}',
    '{"event_id":"e13","quantity":"2","unit_price":"9.5"}',
    '{"event_id":"e14","quantity":2.7,"unit_price":-5.5}',
    '{"event_id":"e15","ab":[1,2],"category":{"a":[1, 2]}}',
    '  {"event_id":"e16"}  ',
    '{"event_id":"e17"}\r',
    '{"event_id":"e18","category":"d\\u00e9cor"}',
    '{"event_id":"e19","quantity":null}',
    '{"event_id":"e20","unit_price":NaN}',
    '{"event_id":"e21","unit_price":1e3,"ctx":{"unit_price":5}}',
    '{"ctx":{"unit_price":1E3},"event_id":"e22","unit_price":1000.0}',
    '{"event_id":"e23","quantity":"1e3","unit_price":2.50}',
]


def test_decode_matches_plain_python(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i int, line string")
    flags = {r.i: r.ok for r in df.select("i", is_event(F.col("line")).alias("ok")).collect()}
    decoded = {r.i: r for r in decode_lines(df, keep=["i"], numbers_as_written=True).collect()}
    for i, line in enumerate(LINES):
        expected = decode(line)
        got = None if i not in decoded else {f: decoded[i][f] for f in EVENT_FIELDS}
        assert got == expected, line
        assert flags[i] == (expected is not None)


def test_event_time_rules(spark):
    # Made-up event times: valid forms, an offset, and broken or impossible ones.
    texts = [
        "2025-06-01T10:00:00Z",
        "2025-06-01T10:00:00.1234567Z",
        "2025-06-10T01:30:55.748+02:00",
        "2025-06-03T07:43:52.402",
        "2025-06-06 12:47:08.366",
        "2025-06-03",
        "1749224485651",
        "2025-02-30T00:00:00Z",
        "2025-06-01T24:00:00Z",
        "2025-06-01T10:00:60Z",
        "2025-06-01T10:00:00Z\n",
        " 2025-06-01T10:00:00Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [
        None if r.ts is None else r.ms
        for r in df.select(parse_event_time(F.col("t")).alias("ts"), F.unix_millis(parse_event_time(F.col("t"))).alias("ms")).collect()
    ]
    assert got == [event_ms(t) for t in texts]


def test_values_read_as_written(spark):
    # Made-up lines whose numbers could be taken for those of another field of the same name.
    lines = [
        '{"category":"1000.0","x":{"category":1e3}}',
        '{"unit_price":1e3,"x":{"unit_price":1000.0}}',
        '{"product_id":1e3,"event_id":1.50,"event_type":"click","event_time":"2025-06-01T00:00:00Z"}',
        '{"category":{"a":[1.50,"2.0 , 3.0]"],"b\\"":-0.0},"product_id":"say \\"1.0\\", 2.0}"}',
        '{"product_id":01.5}',
        '{"product_id":"' + "x" * 30_000 + '\\\\","category":[' + "1.0," * 5000 + "2.0]}",
    ]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: r for r in decode_lines(table, keep=["line_id"], numbers_as_written=True).collect()}
    assert (got[0].category, got[1].unit_price, got[2].product_id, got[2].event_id) == ("1000.0", "1e3", "1e3", "1.50")
    assert (got[3].category, got[3].product_id) == ('{"a":[1.50,"2.0 , 3.0]"],"b\\"":-0.0}', 'say "1.0", 2.0}')
    assert 4 not in got and got[5].product_id == "x" * 30_000 + "\\" and got[5].category == "[" + "1.0," * 5000 + "2.0]"
    assert [(r.product_id, r.event_id) for r in stream_events(table).collect()] == [("1e3", "1.50")]
