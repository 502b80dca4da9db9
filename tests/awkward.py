"""Synthetic sensor network data for edge case tests.

Values come from small pools, so ties, duplicates, boundary values and malformed records are common.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from math import inf, nan

from tests.support import parse_timestamp

COUNTRY_NAMES = [
    "Varnesia",
    "Varnesia",
    "Kédrovia",
    "Ny'Harrow",
    "Sul Tavera",
    None,
    "",
    "a",
    "Z",
    "É",
]
POLLUTANTS = [
    (1, "pm10", "µg/m³", None),
    (2, "pm25", "µg/m³", "PM2.5"),
    (3, "pm25", "ug/m3", "optical"),
    (4, "no2", "ppb", "NO₂"),
    (5, "no2", "µg/m³", "NO₂ mass"),
    (6, "no2", "ppm", None),
    (7, "co", "ppm", "CO"),
    (8, None, None, None),
    (9, "PM25", "µg/m³", "shouting"),
    (11, "country", "a.b", "`odd`"),
]
STATIONS = [*range(1, 41), 3_000_000_000]
VALUES = [
    0.0,
    0.004,
    0.005,
    1.005,
    12.0,
    35.5,
    55.5,
    150.5,
    250.5,
    299.99,
    300.0,
    700.0,
    -0.004,
    -999.0,
]
LATITUDES = [
    "9.8",
    "10.2",
    "10.200001",
    " 10.001 ",
    "1.0002e1",
    "10",
    "10.0030005",
    "-0.0005",
    "0.0005",
]
LONGITUDES = [
    "19.8",
    "20",
    "20.001",
    "+20.002",
    "20.0009999999",
    "20.4",
    "-.0004",
    "0.0006",
]
BAD_COORDINATES = ["", "north", "10,5", "10°", "NaN", "90.000001", "1e400"]

# Synthetic response bodies that are intentionally malformed.
UNREADABLE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"results":[{"id":1}',
    '{"results":[]} x',
    "{}{}",
]
EMPTY_RESULT_BODIES = ["{}", '{"results":null}', '{"results":[]}', '{"detail":"later"}']
TIME_FORMATS = [
    "{}T00:00:00+02:00",
    "{}T00:00:00.75Z",
    "{} 02:30",
    "{}T02:30:00-05:00",
    "{}T24:00:00Z",
    "{}T02:61",
    "{}",
    "2025-02-30T00:00:00Z",
    "2025",
    "0001-01-01T00:00",
    "9999-12-31T23:59",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every snapshot table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    fact_keys = dict.fromkeys(rng.fact_key() for _ in range(2500))
    batch_keys = [
        *rng.sample(list(fact_keys), 60),
        *(rng.fact_key(ahead=10) for _ in range(90)),
    ]
    readings = [rng.reading(seq) for seq in rng.seqs(1500)]
    return {
        "countries": [
            (
                country_id,
                name,
                rng.choice([None, 0.0, 900.0, 5e3, 7e4]),
                rng.choice([None, "North"]),
            )
            for country_id, name in enumerate(COUNTRY_NAMES)
        ],
        "pollutants": POLLUTANTS,
        "locations": [
            rng.location(station_id) for station_id in STATIONS if station_id % 9
        ],
        "sensors": [
            (sensor_id, rng.pollutant_id(), rng.station())
            for sensor_id in range(100, 150)
        ],
        "aqi": [
            (i * 7 - 50, *key, rng.value(), rng.value(), rng.value(), rng.or_null(1.5))
            for i, key in enumerate(fact_keys)
        ],
        "aqi_batch": [
            (
                seq,
                *map(rng.or_null, rng.choice(batch_keys)),
                *(rng.measure() for _ in range(4)),
            )
            for seq in rng.seqs(500)
        ],
        "readings": [*readings, *rng.sample(readings, 100)],
        "capitals": [
            ("Varnesia", "Varn", Decimal("10"), Decimal("20")),
            ("Kédrovia", None, Decimal("10.000050"), Decimal("20.200050")),
            ("Ny'Harrow", "Nul", Decimal("-0.199550"), Decimal("0")),
            ("Sul Tavera", "Half", None, Decimal("20")),
            ("z", "Lower", Decimal("10"), Decimal("20")),
            ("É", "Far", Decimal("50"), Decimal("179.9")),
        ],
        "station_lists": [
            (-3, ",".join(map(str, STATIONS[:30])) + "\r\n"),
            (4, " 0031 ,,1,x,3000000000,-5,7 7,3\n2,1234567890123456789,999\n"),
            (5, ""),
        ],
        "country_payloads": [
            (1, rng.fetch_time(), json.dumps({"results": [{"name": "Gone"}]})),
            (
                5,
                rng.fetch_time(),
                json.dumps({"results": [{"name": n} for n in COUNTRY_NAMES]}),
            ),
            (7, rng.fetch_time(), rng.choice(EMPTY_RESULT_BODIES)),
            (9, rng.fetch_time(), rng.choice(UNREADABLE_BODIES)),
        ],
        "location_payloads": [rng.station_fetch(seq) for seq in rng.seqs(160)],
        "measurement_payloads": [rng.sensor_fetch(seq) for seq in rng.seqs(400)],
    }


class _RandomDataGenerator(random.Random):
    def rarely(self, rare_value, default, probability=0.08):
        return rare_value if self.random() < probability else default

    def or_null(self, value):
        return self.rarely(None, value, 0.05)

    def seqs(self, count):
        return self.sample(range(-2_000_000, 9_000_000), count)

    def station(self):
        return self.rarely(1, self.choice(STATIONS), 1 / 3)

    def pollutant_id(self):
        return self.rarely(2, self.randrange(1, 13), 0.4)

    def value(self):
        return self.rarely(self.choice(VALUES), self.randrange(4000) / 100, 0.25)

    def measure(self):
        return self.rarely(self.choice([None, nan, inf, -inf]), self.choice(VALUES))

    def fetch_time(self):
        return parse_timestamp("2025-04-05") + timedelta(hours=self.randrange(72))

    def fact_key(self, ahead=0):
        days_back = self.rarely(
            self.choice([22, 31, 32, 365, 380]), self.randrange(14), 0.2
        )
        hours = self.rarely(self.choice([2, 2.5, 23]), 0, 0.15)
        ts = parse_timestamp("2025-03-31") + timedelta(
            days=ahead - days_back, hours=hours
        )
        return ts, self.station(), self.pollutant_id()

    def location(self, station_id):
        latitude = self.rarely(self.choice(BAD_COORDINATES), self.choice(LATITUDES))
        locality = self.choice([None, "", "Old Town", "old town", "Old Town ", "Łódź"])
        return station_id, latitude, self.choice(LONGITUDES), station_id % 11, locality

    def reading(self, seq):
        sensor_id = self.rarely(100, self.randrange(100, 112), 1 / 3)
        ts = parse_timestamp("2025-03-08") + timedelta(
            hours=self.randrange(144) / 2, microseconds=self.rarely(1, 0)
        )
        received_at = ts + timedelta(
            hours=self.rarely(self.choice([-90, 24, 36, 48]), 0, 0.2)
        )
        ids = sensor_id, self.rarely(9, sensor_id % 4 + 1), self.rarely(12, 2)
        value = self.rarely(self.measure(), 7.1, 0.25)
        return seq, *map(self.or_null, (*ids, ts)), value, received_at

    def body(self, results):
        payload = json.dumps(
            {"meta": {"found": ">9"}, "results": results},
            ensure_ascii=self.random() < 0.5,
            indent=self.rarely(1, None),
        )
        return self.rarely(
            self.choice(UNREADABLE_BODIES + EMPTY_RESULT_BODIES), payload, 0.15
        )

    def listed_sensor(self, station_id):
        pollutant_id, name, units, display_name = self.rarely(
            (12, "nh3", "ppb", "NH₃"), self.choice(POLLUTANTS)
        )
        parameter = {
            "id": self.rarely(self.choice([None, -1]), pollutant_id),
            "name": self.rarely("n" * self.choice([30, 31]), name),
            "units": self.rarely("𝛍" * self.choice([10, 11]), units),
            self.choice(["display_name", "displayName"]): self.rarely(
                "d" * 21, self.or_null(display_name)
            ),
        }
        sensor_id = self.rarely(
            self.choice([None, 2**32]), 100 + station_id + self.randrange(3)
        )
        return {"id": sensor_id, "parameter": self.or_null(parameter)}

    def station_fetch(self, seq):
        station_id = self.station()
        coordinates = {
            "latitude": self.choice(LATITUDES),
            "longitude": self.choice(LONGITUDES),
        }
        coordinates = self.rarely(coordinates, {"latitude": 10, "longitude": 20.1}, 0.4)
        country = {
            "id": self.rarely(self.choice([None, 65_535, 65_536]), station_id % 12),
            "name": self.rarely(
                self.choice(["c" * 51, None]), self.choice(["New", "Newer"])
            ),
        }
        document = {
            "id": self.rarely(self.choice([None, 2, 2**32]), station_id),
            "locality": self.rarely(
                self.choice([None, "ł" * 50, "l" * 51]), 'The "Port"', 0.2
            ),
            "coordinates": self.or_null(
                {
                    axis: self.or_null(float(degrees))
                    for axis, degrees in coordinates.items()
                }
            ),
            "country": self.or_null(country),
            "sensors": self.or_null(
                [self.listed_sensor(station_id) for _ in range(self.randrange(5))]
            ),
        }
        return (
            seq,
            station_id,
            self.fetch_time(),
            self.body([document, *self.rarely([{"id": 5}], [])]),
        )

    def daily_summary(self):
        day = parse_timestamp("2025-03-29").date() + timedelta(days=self.randrange(12))
        local_time = self.or_null(self.choice(TIME_FORMATS).format(day))
        return {
            "value": self.or_null(self.value()),
            "parameter": self.or_null({"id": self.pollutant_id()}),
            "period": {
                self.choice(["datetime_to", "datetimeTo"]): {"local": local_time}
            },
            "summary": self.or_null(
                {key: self.or_null(self.value()) for key in ("min", "max", "sd")}
            ),
        }

    def sensor_fetch(self, seq):
        station_id = self.station()
        body = self.body([self.daily_summary() for _ in range(self.randrange(1, 6))])
        return (
            seq,
            100 + station_id + self.randrange(3),
            station_id,
            self.fetch_time(),
            body,
        )
