"""A small hand-built catalogue with the cases that matter: trimming, empty and
extra fields, repeat ratings, month and year boundaries, orphans, case variants
and ties.  1454284800 is 2016-02-01 00:00:00 UTC; 1451606400 is 2016-01-01 UTC.

All titles, names and lines here are made up for the tests."""

MOVIE_LINES = [
    "1^ Iron Tide ^A heist, at sea^101 minutes^May 1, 2001^2000^English^Action|Adventure^A One|B Two^C Three",
    '2^Paper Kites^They said "go"^95 minutes^^1999^English^Live-Action|Comedy^D Four^E Five',
    "3^Quiet Orchard^^88 minutes^June 2, 2003^2002^French^Drama^F Six^G Seven",
    "4^Never Rated^x^90 minutes^July 3, 2004^2003^English^Action^H Eight^I Nine^ignored",
    "5^Long Trail^x^120 minutes^May 4, 2005^2004^English^adventure^J Ten^",
]

RATING_LINES = [
    "10,1,4.0,1454284799",
    "11,1,5.0,1454284800",
    "10,2,4.5,1454284800",
    "10,3,2.0,1451606400",
    "10,3,3.0,1451606400",
    "12,5,3.5,1451606399",
    "12,99,1.0,1454284800",
]

TAG_LINES = [
    "10,1,noir,1454284800",
    "11,1, noir ,1454284801",
    "12,1,Noir,1454284802",
    "10,2,,1454284803",
    "11,2,slow burn,1454284804",
    "10,99,orphan,1454284805",
]

# Deliberately corrupted rating lines, made up for the tests; each must be
# rejected by the rating rules.
BAD_RATING_LINES = [
    "uid,mid,score,timestamp",
    "10,1,4.0",
    "10,1.5,4.0,1454284800",
    "10,1,good,1454284800",
    "10,1,4.0,2147483648",
    "",
    "\t\r",
]


def lines_frame(spark, lines, first_id=1):
    rows = [(first_id + i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, line string")
