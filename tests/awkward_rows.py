"""A few rows per input table, made up for the tests, with deliberately corrupt and odd values."""

from datetime import date, datetime

BOM = chr(0xFEFF)
NO_BREAK_SPACE = chr(0xA0)
ZERO_WIDTH_SPACE = chr(0x200B)
WIDE_SPACE = chr(0x3000)
LINE_SEPARATOR = chr(0x2028)
FULL_WIDTH_A = chr(0xFF21)
LARGEST, SMALLEST = 2**63 - 1, -(2**63)


def number_lines(lines):
    return [(3 * index, line) for index, line in enumerate(lines)]


def march_timestamp(day, hour=12):
    return datetime(2025, 3, day, hour)


CORPUS_FILES = [
    ("a/one.txt", "a", march_timestamp(1, 0), "the cat the\nThe dog."),
    (
        "a/sub/two.txt",
        "a",
        march_timestamp(1, 23),
        f"cat{NO_BREAK_SPACE}the\tné\x1cx\x85y{WIDE_SPACE}z\r\n",
    ),
    (
        "a/a copy.txt",
        "a",
        march_timestamp(2),
        f"{BOM}the a{ZERO_WIDTH_SPACE}b x: y:\r\rend{LINE_SEPARATOR}",
    ),
    ("a/empty.txt", "a", march_timestamp(3), ""),
    ("a/unread.txt", "a", march_timestamp(3), None),
    ("a/notes.md", "a", march_timestamp(4), "ignored"),
    ("a/LOUD.TXT", "a", march_timestamp(4), "ignored"),
    (
        "b=1/_hidden%20.txt",
        "b=1",
        march_timestamp(9),
        f'🌍 {FULL_WIDTH_A} the "quoted", back\\slash',
    ),
    ("b=1/.dot.txt", "b=1", march_timestamp(30), "w" * 5000 + " the cat"),
    ("blank/blank.txt", "blank", march_timestamp(10), " \n\n\t"),
    ("flat/flat.txt", "flat", march_timestamp(15), "p q r"),
    ("lone/lone.txt", "lone", march_timestamp(16), "same same"),
    ("other/x.txt.bak", "other", march_timestamp(20), "ignored"),
]

FOLLOW_LINES = [
    "1: 2, 3",
    "2: 3 4",
    "",
    f" \t{WIDE_SPACE}",
    "3:",
    "5: 4,4",
    "5: 4,4",
    f" +006 :{NO_BREAK_SPACE}1,,\t006 ,",
    "4: 2",
    f"{LARGEST}: {SMALLEST}, -0",
    "7: 9223372036854775808",
    "8: 1, n/a",
    "9: 1: 2",
    "10: 1.0",
    "11: 1-2, +",
    "12: ٣",
    "13: 1\x7f",
    "14 15",
    "16",
    ": 1",
    "user17: 1",
    "1 8: 1",
    "99999999999999999999: 1",
]

PLANET_LINES = [
    "Constellation,Star,Planet,Terrain,Hazard,Value",
    "Orion,Prime,I,x,x,30",
    'Orion,Alpha,I,"x ""y"", z",x,10',
    "Orion,Alpha,II,x,x,20,extra",
    "Constellation,Star,Planet",
    "Lyra,Beta,I,x,x,5",
    "Lyra,Beta,I,x,x,5",
    "Beta Lyra,Prime,I,x,x,-3",
    'Lyra,prime,I,x,x," +7 "',
    "Lyra,Prime ,I,x,x,7",
    "Lyra,,I,,,7",
    ",,,,,0",
    '"Far, ""Rim""",Prime,"I"b,x,x,4000000000',
    'Open,Prime,I,x,x,"12',
    'In"side,Prime,I,x,x,1',
    f"Wide,Prime,I,x,x,{LARGEST}",
    f"Wide,Prime,II,x,x,{LARGEST}",
    f"Wide,Prime,III,x,x,{SMALLEST}",
    f"Wide,Prime,IV,x,x,{SMALLEST}",
    'Long,Prime,I,"' + 'a""' * 4000 + '",x,2',
    "",
    "Lyra,Beta,I",
    'Lyra,Beta,I,"cut, off,x,5',
    "Lyra,Beta,I,x,x,",
    "Lyra,Beta,I,x,x,1.5",
    "Lyra,Beta,I,x,x,1_000",
    "Lyra,Beta,I,x,x,9223372036854775808",
]

KEY_LINES = [
    "",
    "",
    " ",
    "test",
    "test\r\n",
    "Test",
    "a\t\rb",
    'q,"',
    "é",
    "敏捷",
    "🌍",
    "k" * 4099,
]


def make_reading(station, name, day, tmax, tmin, load_day=1):
    return (station, name, day, "T", tmax, tmin, march_timestamp(load_day, 2))


STATION_READINGS = [
    make_reading("A", 'ALPHA, "SE"', "1910-01-01", "40", "20"),
    make_reading("A", 'ALPHA, "SE"', "20100101", " 49.", "+.29e2 ", 2),
    make_reading("A", "ALPHA ", " 1919-12-31 ", "10", "30", 3),
    make_reading("A", "ALPHA ", "1920-01-01", "10", "-3.5", 3),
    make_reading("A", "ALPHA ", "1920-01-02", "12", "0", 3),
    make_reading("A", "ALPHA ", "2019-12-31", "11", "1", 4),
    make_reading("A", "ALPHA ", "2020-02-29", "11", "1", 4),
    make_reading("B", "BÉTA", "2010-01-01", "50", "30"),
    make_reading("#B", 'two\r\nor\rthree\nlines \\"\\', "1911-01-01", "50", "30"),
    make_reading("#B", 'two\r\nor\rthree\nlines \\"\\', "2011-01-01", "99", "90"),
    make_reading("C", "GAMMA", "2010-01-01", "60", "40", 9),
    make_reading("C", "GAMMA", "2010-01-01", "60", "40", 9),
    make_reading("C", "Gamma", "20100101", "60", "40", 9),
    make_reading("C", "GAMMA", "2010-01-01", "9", "50", 9),
    make_reading("C", "GAMMA", "2010-01-01", "70", "50", 5),
    make_reading("C", "GAMMA", "2010-01-01", "M", "50", 20),
    make_reading("D", "DELTA", "0001-01-01", "70", "50"),
    make_reading("D", "DELTA", "1582-10-10", "69", "50"),
    make_reading("D", "DELTA", "9999-12-31", "68", "48"),
    make_reading(None, "NO CODE", "2010-01-01", "1", "1"),
    make_reading("", "NO CODE", "bad", "1", "1"),
    make_reading("E", None, "2010-01-01", "1", "1"),
    make_reading("E", "", "2010-01-01", "1", "1"),
    *(
        make_reading("F", "BAD DATES", day, "1", None)
        for day in (
            None,
            "",
            "1900-02-29",
            "0000-01-01",
            "00000000",
            "2012-1-5",
            "2012-0105",
        )
        + ("17/03/1994", "2012-01-05T00", "2012-01-05\t", "20121301", "2012", "2012")
    ),
    *(
        make_reading("G", "BAD NUMBERS", "2012-01-05", value, "1")
        for value in (None, "", "NaN", "Infinity", "-inf", "1e999", "41,5")
        + ("1d", "0x1p3", ".", "1\t")
    ),
]


def make_rental(record_id, site_id, day, hour, count, reported_at=None, working=True):
    return (
        record_id,
        site_id,
        day,
        hour,
        working,
        8.0,
        60,
        count,
        reported_at or datetime(2011, 1, 1),
    )


HOURLY_RENTALS = [
    make_rental(1, 1, date(2011, 12, 31), 8, 10),
    make_rental(2, 1, date(2012, 1, 1), 8, 20, datetime(2012, 1, 3)),
    make_rental(3, 1, date(2012, 1, 1), 17, 40, datetime(2012, 1, 3, 0, 0, 1)),
    make_rental(3, 1, date(2012, 1, 1), 17, 40, datetime(2012, 1, 3, 0, 0, 1)),
    make_rental(4, 1, date(2012, 1, 31), 17, 10),
    make_rental(5, 1, date(2012, 2, 1), 9, 30),
    make_rental(6, 2, date(2012, 1, 2), 3, None),
    make_rental(7, 2, date(2011, 1, 5), None, 30),
    make_rental(8, None, date(2011, 1, 6), 4, 30, working=None),
    make_rental(9, 2, None, 5, 1, working=False),
    (10, None, None, None, None, None, None, None, datetime(2012, 1, 1)),
]

FOLLOW_EVENTS = [
    (1, 1, 2, march_timestamp(3)),
    (2, 1, 2, march_timestamp(1, 23)),
    (2, 1, 2, march_timestamp(1, 23)),
    (3, 2, 1, march_timestamp(4, 0)),
    (4, 3, 3, march_timestamp(2)),
    (5, None, 3, march_timestamp(2)),
    (6, 3, None, march_timestamp(2)),
    (7, 3, 1, None),
    (8, LARGEST, SMALLEST, march_timestamp(6)),
    (9, SMALLEST, LARGEST, march_timestamp(6)),
    (10, 5, LARGEST, march_timestamp(9)),
    (11, 6, 5, march_timestamp(10)),
]

TABLES = {
    "corpus_files": CORPUS_FILES,
    "follow_lines": number_lines(FOLLOW_LINES),
    "follow_events": FOLLOW_EVENTS,
    "planet_lines": number_lines(PLANET_LINES),
    "key_lines": number_lines(KEY_LINES),
    "station_readings": STATION_READINGS,
    "hourly_rentals": HOURLY_RENTALS,
}
