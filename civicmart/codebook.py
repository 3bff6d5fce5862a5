"""Survey column names and response code definitions."""

# The 91 columns selected from a survey release, in the stored table's column order.
CODED_COLUMNS = tuple("""
    v200005 v200006 v201650 v201233 v201575 v201016 v201103 v201200 v201206 v201207
    v201231x v201232 v201363 v201435 v201507x v201508 v201509 v201511x v201516 v201534x
    v201544 v201549x v201567 v201600 v201601 v201606 v201617x v201620 v201623 v201628
    v201005 v201114 v201115 v201116 v201117 v201118 v201119 v201120 v201121 v201122
    v201123 v201126x v201129x v201225x v201234 v201235 v201236 v201237 v201238 v201246
    v201252 v201255 v201258 v201262 v201302x v201305x v201308x v201311x v201314x v201317x
    v201320x v201323x v201324 v201327x v201330x v201333x v201334 v201342x v201345x v201352
    v201353 v201359x v201366 v201367 v201368 v201369 v201372x v201375x v201376 v201377
    v201382x v201400x v201401 v201428 v201433 v201502 v201503 v201602 v201605x v201651
    v201014b
    """.split())

# The same columns as they appear in a release file's header, with a capital V.
HEADER_NAMES = tuple(name.capitalize() for name in CODED_COLUMNS)

CONCERN = "v200005"
FIELD_FLAG = "v200006"
SERIOUSNESS = "v201650"
TRUST = "v201233"
HOME_STATE = "v201014b"
CHILDHOOD_STATE = "v201575"
PARTY = "v201231x"
AGE = "v201507x"
EDUCATION = "v201511x"
SEX = "v201600"
INCOME_BAND = "v201617x"

# Items are the columns on a numeric scale, as opposed to fieldwork flags and state codes.
ITEMS = tuple(
    name
    for name in CODED_COLUMNS
    if name not in (CONCERN, FIELD_FLAG, SERIOUSNESS, HOME_STATE, CHILDHOOD_STATE)
)

# Inclusive range of valid answer codes. Negative codes indicate nonresponse.
ANSWER_RANGE = (1, 99)
SCALES = {
    TRUST: (1, 5),
    PARTY: (1, 7),
    AGE: (18, 99),
    EDUCATION: (1, 5),
    SEX: (1, 2),
    INCOME_BAND: (1, 22),
}

NO_CONCERN = 0
# Took the survey seriously (4, 5), refused to answer (-9) or broke off before the question (-5).
SERIOUS_CODES = (-9, -5, 4, 5)
# Trust ranges from 1 (always) to 5 (never); "always" and "most of the time" count as trusting.
TRUST_CODES = (1, 2, 3, 4, 5)
TRUSTING_CODES = (1, 2)
