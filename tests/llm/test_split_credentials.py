"""Credentials whose parts count only together. All of them are made up for the tests."""

from rollbook.llm import credentials


def test_short_secrets_and_endpoints_with_passwords_are_masked(spark):
    short = "Ab3dEf6hIj9lMn2pQr5tUv8x"
    rows = [(1, f"client_id: bobby then {short} for https://db.example.com"), (2, "use postgres://bob:hunter2@db.example.com now"),
            (3, "use redis://:p%40ss!word@cache.example.com/0 now"), (4, f"only {short} here"),
            (5, "see https://example.com/News/Article2024x?v=aB3dEf6hIj9 and user_id=Bobby2024"), (6, "see http://example.com:8080/a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in credentials.masked_documents(frame).collect()}
    assert masked == dict(rows) | {1: "[SECRET] then [SECRET] for [SECRET]", 2: "use [SECRET] now", 3: "use [SECRET]/0 now"}
