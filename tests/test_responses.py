import json

from farelake.operators.responses import classify_responses
from farelake.plans.loading import quarantine_bad_lines
from farelake.schemas import RESPONSE_SCHEMA
from farelake.sources.landing import to_json_line, read_responses
from tests.support import RUN_TIMESTAMP, response, make_responses_df, values


def test_classification_uses_first_matching_rule(spark):
    cases = [
        ((429, "{}", "timeout"), ("transient", True, "timeout")),
        ((200, "{}", "Timeout"), ("transport_error", False, "Timeout")),
        ((None, "{}"), ("transport_error", False, None)),
        ((429, '{"error": "x"}'), ("rate_limited", True, "429")),
        ((400, '{"error": "x"}'), ("bad_request", False, "x")),
        ((400, '{"error": 7}'), ("bad_request", False, None)),
        ((400, '{"error": "x"} y'), ("bad_request", False, '{"error": "x"} y')),
        ((599, "{}"), ("http_error", False, "599")),
        ((200, None), ("bad_json", False, None)),
        ((200, "1,2"), ("bad_json", False, None)),
        ((200, '{"error": null}'), ("api_error", False, None)),
        ((200, '{"error": 1, "\\u0065rror": "last"}'), ("api_error", False, "last")),
        ((200, '{"inner": {"error": "x"}}'), ("ok", False, None)),
        ((302, '["error"]'), ("ok", False, None)),
        ((600, "null"), ("ok", False, None)),
    ]
    responses_df = make_responses_df(
        spark, *[response(n, *args) for n, (args, _) in enumerate(cases)]
    )
    actual = values(
        classify_responses(responses_df),
        "response_id",
        "outcome",
        "retryable",
        "detail",
    )
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_responses_round_trip_through_landing_files(spark, folder):
    responses_df = make_responses_df(
        spark,
        response(
            2**62, body='é "quoted"\r\n \\ \U0001f6eb\x00', seconds=1e-6, route=" a -"
        ),
        response(-1, None, None, "timeout"),
    )
    responses_df.select(to_json_line()).write.text((folder / "lines").path)
    assert values(read_responses(folder), *RESPONSE_SCHEMA.names) == values(
        responses_df
    )


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    warehouse, folder
):
    def make_line(**overrides):
        record = {**response(1), "fetched_at": "2025-03-02T08:00:00Z", **overrides}
        return json.dumps(record, default=str)

    good_lines = [
        make_line(),
        make_line(worker={"slot": 1}, status=None) + "\r",
        make_line(fetched_at="2025-03-02T15:00:00.000+07:00"),
        make_line(fetched_at="2025-03-02T07:30-0030"),
    ]
    # Deliberately corrupted for the test.
    bad_lines = [
        *[make_line()[:-5], make_line() + " x", f"[{make_line()}]", "null", "\t"],
        *[make_line(response_id=value) for value in (None, "1", 1.0, 2**63)],
        *[
            make_line(origin=7),
            make_line(body={}),
            make_line(status="200"),
            make_line(elapsed_ms=2**31),
        ],
        *[
            make_line(run_date=text)
            for text in ("2025-02-30", "2025-3-2", "2025-03-02T00:00")
        ],
        *[
            make_line(fetched_at=f"2025-03-02{time}")
            for time in ("", "T08:00:00", "T25:00Z")
        ],
        make_line(fetched_at=5),
    ]
    (folder / "landing").write_text(
        "calls.jsonl", "\n".join([*bad_lines, "", "  ", *good_lines, good_lines[0]])
    )
    lines_df = read_responses(folder / "landing")
    assert (
        values(lines_df.filter("is_good"), "fetched_at", "bad_line")
        == [(RUN_TIMESTAMP, None)] * 5
    )
    assert values(lines_df.filter("NOT is_good")) == [
        (*[None] * 10, False, line) for line in sorted(bad_lines)
    ]
    quarantine_bad_lines(warehouse, lines_df)
    assert warehouse.bad_lines.read().count() == len(bad_lines)
