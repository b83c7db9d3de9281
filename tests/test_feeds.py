"""Feed parsing tests using synthetic malformed and adversarial responses."""

import json

from siloscope.sources import feeds
from tests.awkward import at

TIME = '"created_at":"2025-03-01T10:00:00Z"'
ENTRY = f'{{"entry_id":1,{TIME}}}'
RESPONSE = f'{{"feeds":[{ENTRY}]}}'


def make_pulls(rows_of, bodies):
    return rows_of(
        "feed_pulls",
        [(pull_id, 1, at(0), 200, body) for pull_id, body in enumerate(bodies)],
    )


def test_body_must_be_a_single_json_object(rows_of):
    suffixes = [
        '],"x":[1',
        "]}",
        '],"closed":true} junk',
        ",{}",
        ',{"closed":true}]}',
        ",",
    ]
    bodies = [
        f" {RESPONSE}\n",
        f'1],"body":[{RESPONSE}',
        *(RESPONSE + suffix for suffix in suffixes),
    ]
    audit_df = feeds.audit(make_pulls(rows_of, bodies)).orderBy("pull_id")
    assert [row.verdict for row in audit_df.collect()] == ["ok"] + ["malformed"] * 7
    assert (
        feeds.get_valid_entries(feeds.parse(make_pulls(rows_of, bodies))).count() == 1
    )


def test_string_encoded_entries_are_invalid(rows_of):
    encoded_entry = json.dumps(ENTRY)
    entry_with_escapes = (
        f'{{"note":"a \\"b\\" \\\\","entry_id":2,{TIME},"field1":"\\u0032\\n"}}'
    )
    elements = [
        encoded_entry,
        encoded_entry.replace('\\"', "\\u0022"),
        f"[{ENTRY}]",
        entry_with_escapes,
    ]
    parsed_df = feeds.parse(
        make_pulls(rows_of, [f'{{"feeds":[{",".join(elements)}]}}'])
    )
    assert feeds.get_valid_entries(parsed_df).select(
        "entry_id", "temperature"
    ).collect() == [(2, 2.0)]
    invalid_df = feeds.get_invalid_entries(parsed_df).select(
        "entry_pos", "bad_field", "raw_value"
    )
    assert sorted(invalid_df.collect()) == [
        (position, "entry_id", None) for position in (1, 2, 3)
    ]


def test_invalid_numbers_are_quarantined_verbatim(rows_of):
    cases = {
        f'"entry_id":7.50,{TIME}': ("entry_id", "7.50"),
        f'"entry_id":1E2,{TIME}': ("entry_id", "1E2"),
        '"entry_id":1,"created_at" : -0': ("created_at", "-0"),
        f'"entry_id":1,{TIME},"field1":1e10': ("field1", "1e10"),
        f'"entry_id":1,{TIME},"field1":2.50,"field2":12345678901.5': (
            "field2",
            "12345678901.5",
        ),
        f'"entry_id":1,{TIME},"field3":-1e400': ("field3", "-1e400"),
        f'"entry_id":1,{TIME},"field1":1.0,"field4":" 2,5 \\"x\\":1.0"': (
            "field4",
            ' 2,5 "x":1.0',
        ),
        f'"entry_id":1,{TIME},"field1":1.0,"field4":[1]': ("field4", "[1]"),
    }
    bodies = [f'{{"feeds":[{{{fields}}}]}}' for fields in cases]
    invalid_df = feeds.get_invalid_entries(
        feeds.parse(make_pulls(rows_of, bodies))
    ).orderBy("pull_id")
    assert invalid_df.select("bad_field", "raw_value").collect() == list(cases.values())
