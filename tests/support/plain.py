"""Row-by-row reference implementations of jobs that cannot be expressed in SQL, using standard library parsers."""

from __future__ import annotations

import ast
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

from courtline.schemas import LOG_KEY, OPPONENT_STATS, QUOTE_KEY, TEAM_STAT_HEADERS

EASTERN = ZoneInfo("America/New_York")
PACIFIC = ZoneInfo("America/Los_Angeles")
TIMESTAMP_COLUMNS = [
    "snapshot_time_pacific",
    "snapshot_time_utc",
    "feed_time",
    "commence_time",
    "bookmaker_last_update",
]


def try_parse(parse, text):
    try:
        return parse(text)
    except (ValueError, TypeError, SyntaxError):
        return None


def number(text):
    value = try_parse(float, text)
    return value if value is not None and math.isfinite(value) else None


def whole(text):
    value = number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 2**15
        else None
    )


def day(text):
    return try_parse(date.fromisoformat, text) if text and len(text) == 10 else None


def file_day(file_name):
    match = re.search(r"odds_(.{10})_\d{4}\.csv\Z", file_name)
    return match and day(match[1])


def log_key(row):
    return tuple(row[name] for name in LOG_KEY)


def quote_key(row):
    return tuple(row[name] for name in QUOTE_KEY)


def first_by(key_fn, rows):
    first_row_by_key = {}
    for row in rows:
        first_row_by_key.setdefault(key_fn(row), row)
    return first_row_by_key


def literal_list(text):
    value = try_parse(ast.literal_eval, (text or "").strip())
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def iter_games(snapshot):
    games = literal_list(snapshot["payload"])
    for game_no, game in enumerate(games, 1) if games else [(0, {})]:
        fields = {
            name: game.get(name)
            for name in ("sport_key", "commence_time", "home_team", "away_team")
        }
        yield snapshot | fields | {
            "game_no": game_no,
            "event_id": game.get("id"),
            "books": game.get("bookmakers"),
        }


def iter_outcomes(game):
    for bookmaker in game["books"] or [{}]:
        for market in bookmaker.get("markets") or [{}]:
            for outcome in market.get("outcomes") or [{}]:
                key_parts = [
                    game["event_id"],
                    bookmaker.get("key"),
                    outcome.get("name"),
                ]
                yield game | {
                    **{
                        f"bookmaker_{name}": bookmaker.get(name)
                        for name in ("key", "title", "last_update")
                    },
                    "market_last_update": market.get("last_update"),
                    "outcome_name": outcome.get("name"),
                    "price": number(outcome.get("price")),
                    "point": number(outcome.get("point")),
                    "unique_key": None if None in key_parts else "_".join(key_parts),
                }


def live_games(snapshots):
    sorted_rows = sorted(snapshots, key=lambda row: (row["file_name"], row["line_no"]))
    return [row | {"books": literal_list(row["bookmakers"])} for row in sorted_rows]


def live_quotes(snapshots, teams):
    team_codes = {team["full_name"]: team["team"] for team in teams}
    for game in live_games(snapshots):
        for row in iter_outcomes(game):
            home, away, outcome_name = (
                (row[name] or "").strip()
                for name in ("home_team", "away_team", "outcome_name")
            )
            timestamps = {
                name: try_parse(datetime.fromisoformat, row.get(name))
                for name in TIMESTAMP_COLUMNS
            }
            if (
                outcome_name == home
                and home in team_codes
                and away in team_codes
                and timestamps["commence_time"]
            ):
                game_id = f"{timestamps['commence_time'].astimezone(EASTERN).date()}-{team_codes[home]}-{team_codes[away]}"
                yield row | timestamps | {
                    "home_team": home,
                    "away_team": away,
                    "team": team_codes[home],
                    "game_id": game_id,
                }


class HtmlTableParser(HTMLParser):
    def __init__(self, table_id):
        super().__init__()
        self.table_id = table_id
        self.state = "before"
        self.section = None
        self.in_cell = False
        self.rows = {"thead": [], "tbody": []}

    def handle_starttag(self, tag, attrs):
        if (
            self.state == "before"
            and tag == "table"
            and dict(attrs).get("id") == self.table_id
        ):
            self.state = "inside"
        elif self.state == "inside" and tag in self.rows:
            self.section = self.rows[tag]
        elif self.section is not None and tag == "tr":
            self.section.append([])
        elif self.section is not None and tag in ("td", "th"):
            self.section[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th", "tr")
        if tag in self.rows:
            self.section = None
        if tag == "table" and self.state == "inside":
            self.state = "after"

    def handle_data(self, data):
        if self.in_cell:
            self.section[-1][-1] += data


def parse_page_table(page, table_id=None):
    team_table_id = (
        "team_game_log_adv_post" if page["playoffs"] else "team_game_log_adv_reg"
    )
    parser = HtmlTableParser(
        table_id
        or {"team": team_table_id, "player": "pgl_advanced"}.get(page["kind"], "")
    )
    parser.feed(page["html"] or "")
    header, name_counts = [], Counter()
    for i, text in enumerate(parser.rows["thead"][-1] if parser.rows["thead"] else []):
        name = text.strip() or f"Unnamed: {i}"
        header.append(f"{name}.{name_counts[name]}" if name_counts[name] else name)
        name_counts[name] += 1
    return header, [
        [text.strip() or None for text in row] for row in parser.rows["tbody"]
    ]


def page_logs(page, min_body_rows=1):
    header, body = parse_page_table(page)
    rows = [
        (row_no, cells, dict(zip(header, cells)))
        for row_no, cells in enumerate(body, 1)
    ]
    rows = [row for row in rows if row[2].get("Rk") != "Rk"]
    if (
        page["kind"] != "team"
        or len(body) < min_body_rows
        or not all(day(row[2].get("Date")) for row in rows)
    ):
        return
    team_score_cols = [
        name for name in ("Tm", "Tm.1", "PTS", "Tm_Score") if name in header
    ]
    opp_score_cols = [
        name for name in ("Opp.1", "Opp PTS", "Opp.2", "Opp_Score") if name in header
    ]
    for row_no, cells, record in rows:
        if record.get("Opp") is None:
            continue
        team_score, opp_score = map(
            whole,
            (
                (record[team_score_cols[0]], record[opp_score_cols[0]])
                if team_score_cols and opp_score_cols
                else cells[6:8]
            ),
        )
        is_home = {None: True, "@": False}.get(cells[3])
        teams = [page["subject"], record["Opp"]]
        yield {
            "page_id": page["page_id"],
            "row_no": row_no,
            "fetch_day": page["fetched_at"].astimezone(PACIFIC).date(),
            "game_id": "-".join(
                [record["Date"], *(teams if is_home else reversed(teams))]
            ),
            "team": page["subject"],
            "game": whole(record.get("Gtm")),
            "game_date": day(record["Date"]),
            "home": is_home,
            "opp": record["Opp"],
            "tm_score": team_score,
            "opp_score": opp_score,
            "ot": record.get("OT") == "OT",
            "home_margin": (
                None
                if None in (team_score, opp_score)
                else team_score - opp_score if is_home else opp_score - team_score
            ),
            **{
                stat: number(record.get(column))
                for stat, column in TEAM_STAT_HEADERS.items()
            },
            **{
                stat: number(record.get(column))
                for stat, column in zip(OPPONENT_STATS, header[-4:])
            },
        }


def team_logs(pages, min_body_rows=1):
    return [
        log
        for page in sorted(pages, key=lambda page: page["page_id"])
        for log in page_logs(page, min_body_rows)
    ]


def recent_logs(pages):
    return [
        log
        for log in team_logs(pages)
        if 0 <= (log["fetch_day"] - log["game_date"]).days <= 2
    ]


def simulate_daily_ingest(snapshots, pages, teams, logs, staging, odds):
    def to_pacific_date(timestamp):
        return timestamp and timestamp.astimezone(PACIFIC).date()

    def get_snapshot_date(row):
        return to_pacific_date(
            try_parse(datetime.fromisoformat, row["snapshot_time_pacific"])
        )

    stored_log_keys, stored_quote_keys, incoming_logs = (
        set(map(log_key, logs)),
        set(map(quote_key, odds)),
        recent_logs(pages),
    )
    fetch_days = {
        to_pacific_date(page["fetched_at"]) for page in pages if page["kind"] == "team"
    }
    for run_day in sorted(fetch_days.union(map(get_snapshot_date, snapshots)) - {None}):
        new_log_keys = {
            log_key(log) for log in incoming_logs if log["fetch_day"] == run_day
        } - stored_log_keys
        stored_log_keys |= new_log_keys
        raw_rows = [row for row in snapshots if get_snapshot_date(row) == run_day]
        quotes = list(live_quotes(raw_rows, teams))
        staging = staging + quotes
        daily_staged_rows = [
            row
            for row in staging
            if quotes and to_pacific_date(row["snapshot_time_pacific"]) == run_day
        ]
        eligible_rows = [
            row for row in daily_staged_rows if log_key(row) in stored_log_keys
        ]
        promoted_keys = {
            key for key in map(quote_key, eligible_rows) if None not in key
        } - stored_quote_keys
        stored_quote_keys |= promoted_keys
        outcomes = [
            (eligible_rows, "promoted"),
            (quotes, "staged_only_fk_missing"),
            (raw_rows, "odds_prep_empty"),
        ]
        yield {
            "run_day": run_day,
            "inserted_game_logs_rows": len(new_log_keys),
            "odds_rows_raw": len(raw_rows),
            "odds_rows_prepped": len(quotes),
            "staged_odds_rows": len(quotes),
            "fk_eligible_odds_rows": len(eligible_rows),
            "promoted_odds_rows": len(promoted_keys),
            "odds_rows_fk_missing": max(0, len(quotes) - len(eligible_rows)),
            "odds_outcome": next(
                (name for rows, name in outcomes if rows), "no_odds_returned"
            ),
        }


def response_lines(response):
    """Parse a saved live response into snapshot rows, or return ``None`` for a failed fetch."""
    games = try_parse(json.loads, response["body"])
    if not (isinstance(games, list) and all(isinstance(game, dict) for game in games)):
        return None
    defaults = dict.fromkeys(["event_id", "home_team", "away_team", "commence_time"])
    metadata = {
        "file_name": "",
        "snapshot_time_pacific": response["fetched_at"].isoformat(),
    }
    return [
        defaults
        | game
        | metadata
        | {"line_no": line_no, "bookmakers": repr(game.get("bookmakers"))}
        for line_no, game in enumerate(games, 1)
    ]


def settled_bets(signals, results):
    result_by_game = first_by(
        lambda log: log["game_id"],
        (log for log in results if log["home_margin"] is not None),
    )
    line_histories, bets = defaultdict(list), []
    for quote in sorted(signals, key=lambda quote: quote["snapshot_time_pacific"]):
        line_histories[quote["game_id"], quote["bookmaker_key"]].append(quote)
    for (game_id, _), quotes in line_histories.items():
        for bet in [quote for quote in quotes if quote["signal"] != "none"][:1]:
            sign = 1 if bet["signal"] == "home" else -1
            closing_point = quotes[-1]["point"]
            home_margin = (
                result_by_game[game_id]["home_margin"]
                if game_id in result_by_game
                else None
            )
            cover_margin = (
                None if home_margin is None else sign * (home_margin + bet["point"])
            )
            outcome = (
                "open"
                if cover_margin is None
                else (
                    "win"
                    if cover_margin > 0
                    else "loss" if cover_margin < 0 else "push"
                )
            )
            closing_line_fields = {
                "closing_point": closing_point,
                "line_value": sign * (bet["point"] - closing_point),
            }
            bets.append(
                bet
                | closing_line_fields
                | {
                    "side": bet["signal"],
                    "home_margin": home_margin,
                    "outcome": outcome,
                }
            )
    return bets
