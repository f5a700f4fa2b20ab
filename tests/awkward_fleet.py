"""Generate a small random fleet dataset dominated by edge cases. All names and malformed text are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from dipstick.sources.schemas import TABLE_SCHEMAS
from tests.support import at, append_input_files

NOW = at("12 14:10")
SITES = range(1, 10)
STORE_NAMES = [
    "Mart 10",
    "Mart 3",
    "Mart 3",
    "Mart 03",
    None,
    "None",
    "",
    ' Súper|Gas, "9"\r\n',
    "7 Lane",
    "mart 1",
]
TANK_NAMES = [
    "TANK 1",
    "tank  2",
    "SIPHON SET",
    None,
    "",
    "None",
    "A|B",
    "\tUST\v3 ",
    'the "OLD" one',
]
PRODUCTS = [
    "REGULAR",
    " regular ",
    "DIESEL  HD",
    "éxtra 91",
    "E-85 FLEX",
    None,
    " ",
    "None",
]
NUMBERS = [
    "500",
    "1,200.50",
    "0.4",
    "0.5",
    " ",
    "-3",
    "1e3",
    ".5",
    "n/a",
    " 501 ",
    "502",
    "NaN",
]
SPAN_TIMES = ["12 13:53:00", "12 13:52:59.999999", "12 13:53:00.0", "11 10:00:00"]


class EdgeCaseFleet:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.storages = [
            (site, storage, storage_type)
            for site in [*SITES[:-1], 77]
            for storage, storage_type in [
                (1, 100),
                (2, 100),
                (3, 100),
                (1, 101),
                (9, 102),
            ]
            if site == 1 or self.chance(0.85)
        ]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def holed(self, *values, rate: float = 0.04) -> tuple:
        return tuple(None if self.chance(rate) else value for value in values)

    def repeated(self, rows: list) -> list:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [self.pick(rows)] * (len(rows) // 10)
        )
        self.random.shuffle(rows)
        return rows

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        row_ids = sorted(self.random.sample(range(1, 3 * len(rows) + 2), len(rows)))
        return self.random.sample(
            [(row_id, *row) for row_id, row in zip(row_ids, rows)], len(rows)
        )

    def near(self, timestamp: datetime) -> datetime:
        """Randomly offset the timestamp by zero, a millisecond either way, or a rule's boundary value."""
        offsets = [0, 0, 0, 0, 0.001, -0.001, 60, 120, 120.001, 600]
        return timestamp + timedelta(seconds=self.pick(offsets))

    def some_time(self) -> datetime:
        lookback_intervals = self.pick([4, 12, 400])
        return self.near(
            at("12 14:15")
            - timedelta(minutes=15 * self.random.randrange(lookback_intervals))
        )

    def site_master(self) -> list[tuple]:
        time_zones = [
            "America/Chicago",
            "America/Phoenix",
            "Asia/Kolkata",
            "america/denver",
            "+01:00",
            "",
            "EST",
            None,
        ]
        rows = []
        for site, name in zip(SITES, self.random.sample(STORE_NAMES, len(SITES))):
            poll_config = (1, self.pick([15, 60, 1, 0]), self.pick(time_zones), -330)
            rows.append(
                (
                    site,
                    name,
                    *self.holed(min(site, 6), site % 3, *poll_config, rate=0.15),
                )
            )
        return rows

    def storage_master(self) -> list[tuple]:
        storage_keys = [
            storage for storage in self.storages if storage[0] == 1 or self.chance(0.9)
        ] + [(2, 8, 100)]
        return [
            (
                *storage,
                self.pick(TANK_NAMES),
                self.pick(PRODUCTS),
                self.pick(TANK_NAMES),
            )
            for storage in storage_keys
        ]

    def log_inventory(self) -> list[tuple]:
        rows = []
        for site in sorted({storage[0] for storage in self.storages} - {7}):
            step = timedelta(minutes=15 if site < 3 else self.pick([30, 60, 240]))
            end = NOW + timedelta(hours=self.pick([-30, 0, 0, 0, 12]))
            start = self.pick([at("05 22:00"), at("08 20:00")])
            poll_times = [
                self.near(start + n * step)
                for n in range((end - start) // step + 1)
                if self.chance(0.9)
            ]
            volumes = {
                storage: 900.0 for storage in self.storages if storage[0] == site
            }
            water_levels = dict.fromkeys(volumes, 0.5)
            for poll_time in poll_times:
                gauge_time = poll_time + timedelta(
                    seconds=self.pick([0, 0.5, -0.5, 1020, -1021 * (site % 2), 3600])
                )
                for storage in volumes:
                    volumes[storage] = self.next_volume(storage, poll_time, volumes)
                    water_levels[storage] = max(
                        round(
                            water_levels[storage]
                            + self.pick([0] * 12 + [0.2, 0.3, -0.5]),
                            1,
                        ),
                        0.0,
                    )
                    for _ in range(self.pick([1] * 8 + [0, 2])):
                        volume = volumes[storage]
                        if self.chance(0.06):
                            volume = self.pick(
                                [0.0, -1.0, 99999.0, 700.9, 701.0, volume + 5]
                            )
                        measures = (
                            volume,
                            volume - self.pick([0, 4]),
                            self.pick([0.0, 80.5]),
                            0.0,
                            water_levels[storage],
                        )
                        rows.append(
                            self.holed(
                                *storage,
                                gauge_time,
                                poll_time,
                                *measures,
                                volume / 20,
                                65.0,
                                rate=0.015,
                            )
                        )
        return self.repeated(rows)

    def next_volume(self, storage: tuple, poll_time: datetime, volumes: dict) -> float:
        site, storage_id, storage_type = storage
        if storage_type == 101:
            return sum(volumes.get((site, tank, 100), 0.0) for tank in (1, 2))
        if storage_id == 3 and poll_time.day % 2:
            return volumes[storage]
        if poll_time.hour < 5:
            return volumes[storage] - 0.25 * (storage_id == 1)
        deltas = (
            [0, 100, 100, 250]
            if volumes[storage] < 300
            else [0, 0, -20.5, -60, -90, 100]
        )
        return volumes[storage] + self.pick(deltas)

    def const_alarm(self) -> list[tuple]:
        codes = [
            (2001, 1, 1),
            (2002, 1, 1),
            (2003, 2, 1),
            (7112, 2, 2),
            (1, 2, 2),
            (2, 9, 1),
            (3, None, 2),
            (4, 1, 9),
        ]
        lookup_names = ("categories", "devices", "statuses")
        lookup_rows = [
            (name, code, f"{name} one" if code == 1 else None)
            for name in lookup_names
            for code in (1, 2)
        ]
        return lookup_rows + [
            ("codes", code, None if code == 1 else f"Code {code}", *rest, 1)
            for code, *rest in codes
        ]

    def log_alarms(self) -> list[tuple]:
        rows = []
        for alarm_id in range(700):
            raised_at = self.some_time()
            last_updated = raised_at + timedelta(
                minutes=self.pick([0, 1.51, 15, 15, 45, -1])
            )
            site = self.pick([1, 1, 1, 2, 3, 4, 5, 77])
            code = self.pick([2001, 2001, 2002, 2003, 7112, 1, 2, 3, 4, 5])
            status_fields = (
                self.pick([" x ", ""]),
                int(self.chance(0.3) and raised_at.day > 10),
                self.pick([1, 1, 2, 3]),
            )
            rows.append(
                (
                    alarm_id,
                    *self.holed(
                        site,
                        code,
                        raised_at,
                        self.pick([1, 1, 2, None]),
                        *status_fields,
                        last_updated,
                    ),
                )
            )
        return self.repeated(rows)

    def log_limit_status(self) -> list[tuple]:
        rows = []
        for _ in range(400):
            limits = (60.0, 45.0, 0.5, self.pick([700.9] * 5 + [900.0]), 300.0)
            statuses = [int(self.chance(0.3)) for _ in range(5)]
            rows.append(
                self.holed(
                    self.pick([1, 1, 2, 77]),
                    self.pick([1, 2]),
                    self.some_time(),
                    *limits,
                    *statuses,
                )
            )
        return self.repeated(rows)

    def product_levels(self) -> list[tuple]:
        stores = [
            name
            for name in dict.fromkeys([*STORE_NAMES, "Gone 1"])
            if name is not None and self.chance(0.85)
        ]
        return [
            (store, product, self.pick([700, 700, 400, 0, -1]), self.chance(0.4))
            for store in stores
            for product in ["Regular", "Diesel HD", "Éxtra 91", "E-85 FLEX", "", "None"]
            if self.chance(0.8)
        ]

    def level_file(self) -> list[tuple]:
        lines = [
            None,
            "",
            " \r",
            "# note",
            "a|1|1|100|b|c",
            "a|1|1|100|b|c|1|d",
            "a|1|1|2147483648|b|c|1",
        ]
        for site, storage, storage_type in self.storages * 2:
            level = self.pick(
                [
                    "700",
                    "700",
                    "0500",
                    "2147483647",
                    "2147483648",
                    "tbd",
                    "-1",
                    " 5",
                    "",
                ]
            )
            store = self.pick(["Mart 10", "Mart 3", "Mart 03", "", '"Mart" 3 '])
            fields = f"{store}|{self.pick(['', '00'])}{site}|{storage}|{storage_type}| Tank {storage}||{level}"
            lines.append(self.pick(["", "\t "]) + fields + self.pick(["", " \r"]))
        return self.numbered(
            [(line,) for line in self.random.sample(lines, len(lines))]
        )

    def level_edits(self) -> list[tuple]:
        values = [
            "700",
            "700",
            "500",
            " 0500 ",
            "999999999",
            "1000000000",
            "-5",
            "7.5",
            "",
            None,
            "5\n",
            "\t5",
        ]
        rows = []
        for edit_id in self.random.sample(range(1000), 500):
            site, storage, storage_type = self.pick(
                [*self.storages, *self.storages[:1] * 15, (55, 1, 100)]
            )
            name = f"id_{site}_{storage}"
            field_names = [
                name,
                name,
                f"{name}_{storage_type}",
                f"id_0{site}_{storage}_0{storage_type}",
            ]
            malformed_names = [
                "save",
                name.upper(),
                f"{name}\n",
                f"{name}_99999999999",
                f"{name}_",
                f"id_{site}",
            ]
            field_names.append(self.pick(malformed_names))
            rows.append(
                (edit_id, self.some_time(), self.pick(field_names), self.pick(values))
            )
        return self.repeated(rows)

    def setup_export(self) -> list[tuple]:
        rows = []
        for store in [*range(1, 8), *range(1, 4)]:
            for tank in range(1, 4 if store < 7 else 40):
                chained_tanks = [tank + 1, tank + 1, tank - 2]
                linked_tanks = (
                    ["None", "None", "1", "2", "0000000002", "x"]
                    if store < 7
                    else chained_tanks
                )
                values = [
                    *self.random.choices(NUMBERS, k=7),
                    self.pick(["0.000690", "0", " "]),
                    self.pick(linked_tanks),
                ]
                fields = (
                    ['"head"'] * 25
                    + [f'"{value}"' for value in values]
                    + ['"page"', "1"]
                )
                line = "\t".join(
                    self.pick([fields] * 12 + [fields[:-1], [*fields, ""], []])
                )
                rows.append(self.holed(store, tank, line))
        return self.numbered(self.random.sample(rows, len(rows)))

    def limit_sheet(self) -> list[tuple]:
        lines = [
            None,
            "",
            " \t",
            "Store fuel refill low water",
            "1 Regular 5 5",
            "99999999999999999999 a 1 2 3",
        ]
        for _ in range(30):
            product = self.pick(["Regular", "Diesel_hd", "DIESEL HD", "Éxtra_91", "_"])
            limits = map(
                self.pick,
                [NUMBERS[:4] + NUMBERS[5:], ["500", "-"], ["0.6", "1", "-", "n/a"]],
            )
            store = self.pick(["1", "1", "02", "3", "6", "8"])
            lines.append(
                self.pick([" ", "\t", "  "]).join([store, product, *limits, "\r"])
            )
        return self.numbered(
            [(line,) for line in self.random.sample(lines, len(lines))]
        )

    def span(self) -> str:
        timestamps = ["None", *(f"2025-03-{time}" for time in SPAN_TIMES)]
        volumes = [self.pick(["700.9", "701", "701.0", "-1", "None"]), "5", "0.0"]
        fields = [*map(str, self.pick(self.storages[:8])), *volumes]
        fields += [
            self.pick(timestamps),
            self.pick(["TANK 1", "Set", "a\rb"]),
            self.pick(["REGULAR", "x &amp; y", ""]),
        ]
        fields.append(self.pick(["Mart 3", "Mart 10", "None", ""]))
        if self.chance(0.3):
            malformed_values = [
                "None",
                "",
                " 1",
                "1e3",
                "a|b",
                "a\nb",
                "2025-02-30 00:00:00",
                "2025-03-12 24:00:00",
                "9" * 20,
            ]
            fields[self.random.randrange(7)] = self.pick(malformed_values)
        opening_tag = self.pick(
            ["<span>"] * 15
            + ['<span class="x">', "<span></span><span>", "<span><span>"]
        )
        return opening_tag + "|".join(fields) + "</span>"

    def published_docs(self) -> list[tuple]:
        titles = [
            None,
            "tank snapshot 1",
            *(f"Tank Snapshot {district}" for district in [*"111112", "02", "1\n"]),
        ]
        rows = []
        for _ in range(40):
            html = "".join(
                self.span() + self.pick(["", "\n"])
                for _ in range(self.pick([0, 3, 15, 15]))
            )
            rows.append(
                (
                    self.pick(titles),
                    self.pick([NOW, at("11 10:17")]),
                    *self.holed(html, rate=0.1),
                )
            )
        return self.numbered(rows)


def write_edge_case_fleet(data_dir: Path, seed: int) -> str:
    """Write each table as two files and return the data directory."""
    fleet = EdgeCaseFleet(seed)
    for table_name in TABLE_SCHEMAS:
        rows = getattr(fleet, table_name)()
        append_input_files(data_dir, **{table_name: rows[::2]})
        append_input_files(data_dir, **{table_name: rows[1::2]})
    return str(data_dir)
