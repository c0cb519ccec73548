"""Analyses of the field, tyres, teams, circuits and values, each compared with a plain loop over the staged rows."""

import math
import os
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from pitwall import sql
from pitwall.plans import circuits, field, teams, tyre_fits, value_checks
from tests.compare import assert_same_rows, duck, rows_of_spark


class Staged:
    """Rows of the staged tables and reports of one landing, as dictionaries."""

    def __init__(self, landing):
        self.landing, self.con, self.tables = landing, duck(landing), {}

    def __getattr__(self, name):
        if name not in self.tables:
            found = self.con.execute(sql.statement(name))
            columns = [c[0] for c in found.description]
            self.tables[name] = [dict(zip(columns, row)) for row in found.fetchall()]
        return self.tables[name]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def staged(request, data_root):
    return Staged(os.path.join(data_root, request.param))


def _group(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys)].append(row)
    return groups


RACE = ["year", "event_id_within_year"]
ENTRY = [*RACE, "driver_number"]


def _races(staged):
    """Per race, per car, per lap number: the smallest value of every column."""
    races = defaultdict(lambda: defaultdict(dict))
    for (*race, car, lap), rows in _group(staged.stg_laps, *ENTRY, "lap_number").items():
        if car is not None:
            least = {c: min((r[c] for r in rows if r[c] is not None), default=None) for c in rows[0]}
            races[tuple(race)][car][lap] = least
    return races


def _in_pits(lap):
    return lap["pit_in_time_seconds"] is not None or lap["pit_out_time_seconds"] is not None


def _blank(text):
    return text is None or not text.strip(" ")


def _clean(lap):
    return lap["track_status_concat"] == "1" and not _in_pits(lap) and lap["lap_time_seconds"] is not None and lap["tyre_life_in_laps"] is not None


def place_changes_by_cause(staged):
    for race, cars in _races(staged).items():
        counts = {car: dict.fromkeys(field.CHANGES, 0) for car in cars}
        for one, other in combinations(cars, 2):
            x, y = cars[one], cars[other]
            both = [n for n in sorted(x.keys() & y.keys()) if None not in (x[n]["lap_end_position"], y[n]["lap_end_position"])
                    and x[n]["lap_end_position"] != y[n]["lap_end_position"]]
            leads = {n: x[n]["lap_end_position"] < y[n]["lap_end_position"] for n in both}
            for first, second in zip(both, both[1:]):
                if leads[first] != leads[second]:
                    stop = any(_in_pits(car[n]) for car in (x, y) for n in car if first < n <= second)
                    winner, loser = (one, other) if leads[second] else (other, one)
                    counts[winner]["stop_gains" if stop else "track_gains"] += 1
                    counts[loser]["stop_losses" if stop else "track_losses"] += 1
            if both:
                ahead, behind = (one, other) if leads[both[-1]] else (other, one)
                counts[behind]["retirement_gains"] += max(cars[behind]) > max(cars[ahead])
        yield from ((*race, car, *c.values()) for car, c in counts.items())


def laps_in_traffic(staged):
    for race, cars in _races(staged).items():
        ends = [(lap["total_session_time_seconds"], car, n) for car, laps in cars.items() for n, lap in laps.items()
                if lap["total_session_time_seconds"] is not None and lap["pit_in_time_seconds"] is None]
        for clock, car, n in ends:
            before = [(t, other) for t, other, _ in ends if t < clock and other != car]
            latest = max((t for t, _ in before), default=None)
            yield (*race, car, n, min((c for t, c in before if t == latest), default=None), None if latest is None else clock - latest)


def neutralised_periods(staged):
    for race, laps in _group(staged.stg_laps, *RACE).items():
        for kind, codes in (("safety_car", "4"), ("red_flag", "5"), ("virtual_safety_car", "67")):
            spans = sorted((lap["lap_start_time_seconds"], lap["total_session_time_seconds"], lap["driver_number"] or "") for lap in laps
                           if set(codes) & set(lap["track_status_concat"] or "") and lap["lap_start_time_seconds"] is not None
                           and lap["total_session_time_seconds"] is not None and lap["lap_start_time_seconds"] <= lap["total_session_time_seconds"])
            found = []
            for start, end, car in spans:
                if found and start - found[-1][1] <= 0.0015:
                    found[-1][1] = max(found[-1][1], end)
                    found[-1][2].add(car)
                else:
                    found.append([start, end, {car}])
            yield from ((*race, kind, k, start, end, len(cars - {""})) for k, (start, end, cars) in enumerate(found, 1))


def time_lost_to_winner(staged):
    winners = {race: min(r["driver_number"] for r in rows if r["finishing_position"] == 1)
               for race, rows in _group(staged.stg_results, *RACE).items() if any(r["finishing_position"] == 1 for r in rows)}
    for race, cars in _races(staged).items():
        best = cars.get(winners.get(race), {})
        for car, laps in cars.items():
            parts, compared = [0.0] * 4, 0
            for n in laps.keys() & best.keys() if car != winners.get(race) else ():
                own, other = laps[n], best[n]
                if None in (own["lap_time_seconds"], other["lap_time_seconds"]):
                    continue
                ages = own["tyre_life_in_laps"], other["tyre_life_in_laps"]
                cause = (0 if _in_pits(own) or _in_pits(other) else
                         1 if set("4567") & set((own["track_status_concat"] or "") + (other["track_status_concat"] or "")) else
                         2 if None not in ages and ages[0] > ages[1] else 3)
                parts[cause] += own["lap_time_seconds"] - other["lap_time_seconds"]
                compared += 1
            if compared:
                yield (*race, car, compared, sum(parts), *parts)


def _line(points):
    x, y = np.array(points, float).T
    slope, start = np.polyfit(x - x.mean(), y, 1)
    return slope, float(((y - start - slope * (x - x.mean())) ** 2).sum())


def stint_tyre_cliffs(staged):
    for stint, laps in _group([lap for lap in staged.stg_laps if _clean(lap) and lap["is_accurate"]], *ENTRY, "stint_nr").items():
        points = [(lap["tyre_life_in_laps"], lap["lap_time_seconds"]) for lap in laps]
        ages = sorted({x for x, _ in points})
        if len(ages) < 6:
            continue
        best = None
        for k in range(3, len(ages) - 2):
            low, high = _line([p for p in points if p[0] < ages[k]]), _line([p for p in points if p[0] >= ages[k]])
            total = max(low[1] + high[1], 0.001)
            if best is None or total < best[0] - 1e-9:
                best = total, ages[k], low[0], high[0]
        falls = len(points) * math.log(max(_line(points)[1], 0.001) / best[0]) > 5 * math.log(len(points)) and best[3] > best[2]
        yield (*stint, len(points), *(best[1:] if falls else (None,) * 3))


def team_identities(staged):
    pairs = _group(staged.stg_results, "team_id", "team_name")
    left = set(pairs)
    while left:
        team, grown = {left.pop()}, True
        while grown:
            grown = {p for p in left for q in team if any(not _blank(p[k]) and p[k] == q[k] for k in (0, 1))}
            team, left = team | grown, left - grown
        names = [sorted(p[k] for p in team if not _blank(p[k])) for k in (0, 1)]
        for pair in team:
            years = [r["year"] for r in pairs[pair]]
            yield (*pair, next((n[0] for n in names if n), None), min(years), max(years), len({r["result_id"] for r in pairs[pair]}))


def driver_ratings(staged):
    pace = {e: np.mean([lap["lap_time_seconds"] for lap in laps]) for e, laps in _group([lap for lap in staged.stg_laps if _clean(lap)], *ENTRY).items()}
    cars = defaultdict(list)
    for entry, rows in _group(staged.stg_results, *ENTRY).items():
        driver, team = (min((r[c] for r in rows if not _blank(r[c])), default=None) for c in ("driver_id", "team_name"))
        if entry in pace and driver and team:
            cars[(*entry[:2], team)].append((driver, pace[entry]))
    gaps = [(a, b, 200 * (p - q) / (p + q)) for entries in cars.values() for (a, p), (b, q) in combinations(entries, 2) if a != b]
    names = sorted({d for a, b, _ in gaps for d in (a, b)})
    matrix = np.array([[(d == a) - (d == b) for d in names] for a, b, _ in gaps], float)
    ratings = dict(zip(names, np.linalg.lstsq(matrix, np.array([g for *_, g in gaps]), rcond=None)[0]))
    group = {d: d for d in names}
    for _ in names:
        for a, b, _ in gaps:
            group[a] = group[b] = min(group[a], group[b])
    for d in names:  # the solution of least norm has mean zero in each group
        yield d, group[d], sum(d in (a, b) for a, b, _ in gaps), ratings[d]


def circuit_report(staged):
    places = defaultdict(set)
    for year, event, country, location in staged.con.execute(
            "SELECT year, RoundNumber, Country, Location FROM race_calendar WHERE EventFormat IS DISTINCT FROM 'testing'").fetchall():
        places[country and country.strip(" "), location and location.strip(" ")].add((year, event))
    def mean(values):
        return sum(values) / len(values) if values else None
    for place, races in places.items():
        laps, stops, clean = ([r for r in table if (r["year"], r["event_id_within_year"]) in races]
                              for table in (staged.stg_laps, staged.rpt_pit_efficiency, staged.rpt_tyre_degradation))
        lengths = [r["pit_length_seconds"] for r in stops if r["is_valid_pit_efficiency_event"]]
        if laps:
            yield (*place, len({(r["year"], r["event_id_within_year"]) for r in laps}), len(laps), sum(bool(set("456") & set(r["track_status_concat"] or "")) for r in laps),
                   len(lengths), mean(lengths), len(clean), mean([r["slowed_down_by_seconds"] for r in clean]))


def value_quality_report(staged):
    checks = defaultdict(list)
    cars = [lap for lap in staged.stg_laps if lap["driver_number"] is not None]

    def falls(laps, column):
        laps = [lap for lap in laps if lap[column] is not None]
        return any(a["lap_number"] < b["lap_number"] and a[column] >= b[column] for a in laps for b in laps)
    for (year, *_), laps in _group(cars, *ENTRY).items():
        numbers = {lap["lap_number"] for lap in laps}
        checks[year, "lap_sequence"].append(not set(range(1, max(numbers) + 1)) <= numbers)
        checks[year, "clock_order"].append(falls(laps, "total_session_time_seconds"))
    for (year, *_), laps in _group(cars, *ENTRY, "stint_nr").items():
        checks[year, "tyre_age"].append(falls(laps, "tyre_life_in_laps"))
        checks[year, "stint_compound"].append(len({lap["compound"] for lap in laps} - {None}) > 1)
    for lap in staged.stg_laps:
        known = value_checks.COMPOUNDS + value_checks.COMPOUNDS_OF_2018 * (lap["year"] == 2018)
        times = [lap[f"sector_{k}_time_seconds"] for k in (1, 2, 3)] + [lap["lap_time_seconds"]]
        checks[lap["year"], "compound_code"].append(lap["compound"] not in [*known, None])
        checks[lap["year"], "status_code"].append(bool(set(lap["track_status_concat"] or "") - set("1234567")))
        checks[lap["year"], "sector_sum"].append(None not in times and abs(sum(times[:3]) - times[3]) > 0.0015)
    for (year, _), rows in _group(staged.stg_results, *RACE).items():
        places = {(r["finishing_position"], r["driver_number"]) for r in rows if r["finishing_position"] is not None}
        checks[year, "finishing_place"].append(len(places) > len({p for p, _ in places}))
    yield from ((*check, len(found), sum(found)) for check, found in checks.items())


@pytest.mark.parametrize("job,loop", [
    (field.place_changes_by_cause, place_changes_by_cause), (field.laps_in_traffic, laps_in_traffic),
    (field.neutralised_periods, neutralised_periods), (field.time_lost_to_winner, time_lost_to_winner),
    (tyre_fits.stint_tyre_cliffs, stint_tyre_cliffs), (teams.team_identities, team_identities), (teams.driver_ratings, driver_ratings),
    (circuits.circuit_report, circuit_report), (value_checks.value_quality_report, value_quality_report),
], ids=lambda job: getattr(job, "__name__", ""))
def test_job_equals_a_plain_loop(spark, staged, job, loop):
    assert_same_rows(rows_of_spark(job(spark, staged.landing)), list(loop(staged)), rel=1e-5)


def test_gains_equal_losses(spark, staged):
    totals = field.place_changes_by_cause(spark, staged.landing).groupBy(*RACE).sum(*field.CHANGES).collect()
    assert totals and all(r["sum(track_gains)"] == r["sum(track_losses)"] and r["sum(stop_gains)"] == r["sum(stop_losses)"] for r in totals)


def test_stop_plans_cost_their_own_laps(spark, staged):
    laps, stops = _group(staged.stg_laps, *RACE), _group([r for r in staged.rpt_pit_efficiency if r["is_valid_pit_efficiency_event"]], *RACE)
    plans = _group([r.asDict() for r in tyre_fits.best_stop_plan(spark, staged.landing).collect()], *RACE)
    for race, rows in laps.items():
        by_compound = {c: found for (c,), found in _group([lap for lap in rows if _clean(lap) and lap["compound"]], "compound").items()
                       if len({lap["tyre_life_in_laps"] for lap in found}) > 1}
        names = sorted(by_compound)
        used = [(names.index(c), lap) for c in names for lap in by_compound[c]]
        matrix = np.array([[float(k == c) for c in range(len(names))] + [lap["tyre_life_in_laps"] * (k == c) for c in range(len(names))] + [lap["lap_number"]]
                           for k, lap in used], float)
        if not used or race not in stops or np.linalg.matrix_rank(matrix) < matrix.shape[1]:
            assert race not in plans
            continue
        fit = np.linalg.lstsq(matrix, np.array([lap["lap_time_seconds"] for _, lap in used]), rcond=None)[0]
        pit = np.mean([r["pit_length_seconds"] for r in stops[race]])
        for plan in plans.get(race, []):
            number, cost = 0, plan["stops"] * pit
            assert len(plan["compounds"]) == len(plan["stint_laps"]) == plan["stops"] + 1
            for compound, length in zip(plan["compounds"], plan["stint_laps"]):
                assert 1 <= length <= max(lap["tyre_life_in_laps"] for lap in by_compound[compound])
                k = names.index(compound)
                for age in range(1, length + 1):
                    number += 1
                    cost += fit[k] + fit[len(names) + k] * age + fit[-1] * number
            assert number == max(lap["lap_number"] for lap in rows)
            assert plan["predicted_seconds"] == pytest.approx(cost, rel=1e-7)


@pytest.mark.parametrize("laps", [1, 5, 9])
def test_stop_plans_beat_all_others(laps):
    tyres = {"HARD": (90.0, 0.1, 9), "MEDIUM": (89.5, 0.3, 6), "SOFT": (89.0, 0.8, 3)}
    found = {stops: (seconds, sum(stints)) for stops, seconds, _, stints in tyre_fits.plan_stops(tyres, laps, 3)}
    for stops in range(4):
        costs = [sum(m * tyres[c][0] + tyres[c][1] * m * (m + 1) / 2 for c, m in zip(compounds, stints))
                 for stints in product(range(1, laps + 1), repeat=stops + 1) if sum(stints) == laps
                 for compounds in product(tyres, repeat=stops + 1) if all(m <= tyres[c][2] for c, m in zip(compounds, stints))]
        assert (stops in found) == bool(costs)
        if costs:
            assert found[stops] == (pytest.approx(min(costs)), laps)


def test_planted_cliff_and_straight_stint(spark):
    schema = "year long, event_id_within_year long, driver_number string, stint_nr long, track_status_concat string, pit_in_time_seconds double, " \
             "pit_out_time_seconds double, lap_time_seconds double, tyre_life_in_laps long, is_accurate boolean"
    laps = [(2023, 1, car, 1, "1", None, None, 90 + 0.05 * age + (0.6 * (age - 12) if car == "1" and age > 12 else 0), age, True)
            for car in ("1", None) for age in range(1, 21)]
    found = {r.driver_number: r for r in tyre_fits.tyre_cliffs(spark.createDataFrame(laps, schema)).collect()}
    assert found["1"].cliff_tyre_life in (12, 13) and found["1"].slope_after == pytest.approx(0.65, abs=1e-3)
    assert found[None].clean_laps == 20 and found[None].cliff_tyre_life is None


def test_one_team_through_a_long_chain(spark):
    # Made-up teams, each renamed and entered under a new id in turn.
    chain = [(k, f"id{k // 2:03}", f"name{(k + 1) // 2:03}", 2000 + k) for k in range(200)]
    rows = chain + [(900, "", "name900", 2001), (901, "  ", None, 2001), (902, None, "name901", 2002), (903, "é", "", 2003)]
    results = spark.createDataFrame(rows[::-1] + rows[:5], "result_id long, team_id string, team_name string, year long")
    found = {(r.team_id, r.team_name): r.team for r in teams.identify_teams(results).collect()}
    assert {found[i, n] for _, i, n, _ in chain} == {"id000"}
    assert [found[i, n] for _, i, n, _ in rows[200:]] == ["name900", None, "name901", "é"]


def test_ratings_recover_a_planted_order():
    pace, draw = np.linspace(-1, 1, 60), np.random.default_rng(1)
    a = np.r_[np.arange(59), draw.integers(0, 60, 40)]
    b = np.r_[np.arange(1, 60), (a[59:] + 7) % 60]
    n = draw.integers(1, 9, len(a)).astype(float)
    assert np.allclose(teams.solve_ratings(a, b, n, n * (pace[a] - pace[b]), 60), pace, atol=1e-6)
