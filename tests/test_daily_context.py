"""The daily context record gathers each day's figures, on small tables made up for this test."""

import datetime as dt
import json

from hourglass.plans.signals import daily_context


def test_record_of_each_day(spark, tmp_path):
    def worn(day, steps, asleep, in_bed):
        body = {"activities": {"summary": {"steps": steps, "caloriesOut": 2000}}, "sleep": {"summary": {"totalMinutesAsleep": asleep, "totalTimeInBed": in_bed}},
                "heart": {"activities-heart": [{"value": {"restingHeartRate": 50 + day}}]}}
        return 1, json.dumps({"raw_json": json.dumps(body)}), f"2026-05-0{day}", dt.datetime(2026, 5, day, 23)

    def window(i, feed, app, start, minutes):
        return 1, feed, i, f"2026-05-{start}:00+00:00", minutes * 60.0, {"app": app, "title": "x"}, f"2026-05-{start[:2]}"

    meals = ("breakfast", "lunch", "dinner", "sweets", "exercise")
    eaten = {m: None for m in meals} | {"breakfast": {"total_kcal": 210.0, "items": [{"name": "Toast", "quantity": "1", "kcal": 210.0}]}}
    tables = {
        "wearable_days": ([worn(1, 1000, 360, 400), worn(2, 0, 480, 480), worn(3, 3000, 300, 0)], "subject_id long, raw_json string, dt string, fetched_at timestamp_ntz"),
        "device_events": ([window(1, "window_work", "Code", "01T10:00", 90), window(2, "window_desk", "YouTube", "01T22:00", 30), window(3, "window_desk", "YouTube", "03T01:00", 15)],
                          "subject_id long, feed string, event_id long, timestamp string, duration double, data map<string,string>, dt string"),
        "meal_days": ([(1, "2026-05-01", eaten, {"energy": {"value": 210.0, "unit": "kcal"}}, "2026-05-01", dt.datetime(2026, 5, 1))],
                      "subject_id long, date string, meal_records struct<" + ", ".join(
                          f"{m}: struct<total_kcal: double, items: array<struct<name: string, quantity: string, kcal: double>>>" for m in meals)
                      + ">, nutrition_summary map<string, struct<value: double, unit: string>>, dt string, fetched_at timestamp_ntz"),
        "timeline_raw": ([], "subject_id long, start_time string, end_time string, segment_type string, place_id string, place_semantic_type string, "
                             "place_lat_lng string, activity_type string, distance_meters double, route_points_json string, dt string"),
        "subjects": ([(1, "UTC", "home.example", 35.0, 139.0, 3600, 3600)],
                     "subject_id long, time_zone string, home_domain string, home_lat double, home_lng double, work_target_sec int, dev_target_sec int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = daily_context(spark, str(tmp_path)).orderBy("target_date").collect()
    assert [r.target_date.day for r in got] == [1, 2, 3]
    first, second, third = (r.context for r in got)
    fitness = [(c.fitness.steps, c.fitness.minutes_asleep, c.fitness.sleep_efficiency, c.fitness.resting_heart_rate) for c in (first, second, third)]
    assert fitness == [(1000, 360, 0.9, 51), (None, 480, 1.0, 52), (3000, 300, None, 53)]
    assert (first.work.work_hours, second.work.work_hours) == (1.5, None)
    assert (first.meals.breakfast, first.meals.lunch, second.meals.breakfast) == ("Toast (210kcal)", None, None)
    assert [c.signals.streak_days for c in (first, second, third)] == [1, None, 1]
    assert (first.signals.late_total_minutes, first.signals.late_breakdown) == (30, {"MEDIA": 30})
    assert third.signals.past_midnight["MEDIA"] == 15
    assert json.loads(got[0].context_json)["fitness"]["steps"] == 1000
