"""Word lists shared by several operators."""

# The most common function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can do does each for from had has have he her his how i if in is
    it its not of on or our she so than that the their then there they this to was we were what when which who will
    with would you your

    aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in ist mit nach nicht
    oder sich sie sind und von war wie wir wird zu

    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son
    sont sur un une vous

    a al como con de del el en es esta la las lo los más no para pero por que se su sus un una y
    """.split())

# English digit names, indexed by value.
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
