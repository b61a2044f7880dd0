"""Synthetic test data: dirty bars and their expected gold rows, computed by hand."""

from tests.helpers import NAN, make_timestamp

DIRTY_BARS_CSV = """\
2022-01-03,10,12,9,11,100,AAA
2022-01-03,8,9,5,6,50,AAA
2022-01-03,,12,9,11,100,BBB
2022-01-03,10,NA,9,NULL,,CCC
2022-01-03,10,12,NaN,8,16777217,DDD
2022-01-03,NaN,12,9,,100,EEE
2022-01-03,,12,9,NaN,100,FFF
2022-01-03,0,1,0,1,10,GGG
2022-01-04,10,11,9,10,100,AAA
date,open,high,low,close,volume,Name"""

CLOSED_DAYS = [
    ("AAA", make_timestamp(0), 4.0, 150.0, 15.0),
    ("BBB", make_timestamp(0), 3.0, 100.0, 0.0),
    ("CCC", make_timestamp(0), 0.0, 0.0, 0.0),
    ("DDD", make_timestamp(0), 0.0, 16777216.0, 20.0),
    ("EEE", make_timestamp(0), 3.0, 100.0, None),
    ("FFF", make_timestamp(0), 3.0, 100.0, NAN),
    ("GGG", make_timestamp(0), 1.0, 10.0, None),
]
ALL_DAYS = [
    *CLOSED_DAYS,
    ("AAA", make_timestamp(1), 2.0, 100.0, 0.0),
    ("Name", None, None, 0.0, None),
]

CORRECTIONS_CSV = """\
name,timestamp,max_range,volume_sum,delta_total_percents
AAA,2022-01-10 00:00:00,9,9,2.5
ZZZ,2022-01-03 00:00:00,1.5,20,3.5
"""
