"""Small inputs written by the tests. All rows are made up for the tests."""

# Drawing records as NDJSON, one per line (made up). Rows, in order:
#  1 ordinary; 2 start of Saturday, distance exactly 100; 3 end of Sunday, distance just
#  over 100; 4 end of Friday; 5 bad country; 6 country with a trailing newline; 7 short key;
#  8 bad word; 9, 10 clean but another word; 11 boolean as text plus an unknown field;
#  12 non-boolean; 13 empty drawing; 14 broken JSON.
DRAWINGS_NDJSON = "\n".join([
    '{"word":"kite","countrycode":"US","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000001","drawing":[[[120,3],[50,4]],[[0],[0]]]}',
    '{"word":"kite","countrycode":"US","timestamp":"2024-01-06 00:00:00.12345 UTC","recognized":false,"key_id":"0000000000000002","drawing":[[[60,255],[80,255]]]}',
    '{"word":"kite","countrycode":"DE","timestamp":"2024-01-07 23:59:59.9999 UTC","recognized":false,"key_id":"0000000000000003","drawing":[[[1],[100]]]}',
    '{"word":"kite","countrycode":"DE","timestamp":"2024-01-05 23:59:59.9 UTC","recognized":false,"key_id":"0000000000000004","drawing":[[[200],[0]]]}',
    '{"word":"kite","countrycode":"U5","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000005","drawing":[[[200],[200]]]}',
    '{"word":"kite","countrycode":"US\\n","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000006","drawing":[[[0],[0]]]}',
    '{"word":"kite","countrycode":"FR","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"000000000000007","drawing":[[[150],[0]]]}',
    '{"word":"kite2","countrycode":"US","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000008","drawing":[[[150],[0]]]}',
    '{"word":"box kite","countrycode":"US","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000009","drawing":[[[150],[0]]]}',
    '{"word":"Kite","countrycode":"US","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000010","drawing":[[[150],[0]]]}',
    '{"word":"kite","countrycode":"US","timestamp":"2024-01-06 09:00:00.1 UTC","recognized":"TRUE","key_id":"0000000000000011","drawing":[[[0],[101]]],"note":"extra"}',
    '{"word":"kite","countrycode":"US","timestamp":"2024-01-06 09:00:00.1 UTC","recognized":"yes","key_id":"0000000000000012","drawing":[[[0],[0]]]}',
    '{"word":"kite","countrycode":"US","timestamp":"2024-01-08 09:00:00.1 UTC","recognized":true,"key_id":"0000000000000013","drawing":[]}',
    '{not json',
]) + "\n"

# Shape listing CSV (made up): key 4 has no country, key 6 is listed twice, 99 has no stats.
SHAPES_CSV = """word,countrycode,key_id
kite,US,1
kite,US,2
other,DE,3
kite,,4
kite,FR,5
kite,FR,6
kite,FR,6
kite,JP,7
kite,BR,99
"""

# Stroke statistics CSV (made up): key 3's word differs from the shapes word, key 5 sits on
# the bound, key 7 is not a number, keys 8 and 9 have no shape.
STATS_CSV = """word,recognized,key_id,Total_Strokes
kite,True,1,4
kite,False,2,3
kite,False,3,9
kite,False,4,2
kite,False,5,10
kite,False,6,1
kite,False,7,junk
kite,True,8,7
kite,False,9,12
"""

# Edge list (made up): z has no out-links, d no in-links, "b c" is repeated, "c c" loops.
EDGES_TEXT = """a b
b c
a c
c a
a z
b a
b c
c c
d c
"""

# Ranks of that graph after each step, to five decimals.
EDGE_STEPS = {
    1: {"a": 0.85833, "b": 0.43333, "c": 2.27500, "d": 0.15000},
    2: {"a": 1.23965, "b": 0.39319, "c": 1.73312, "d": 0.15000},
    3: {"a": 0.99798, "b": 0.50123, "c": 1.58812, "d": 0.15000},
    4: {"a": 0.96697, "b": 0.43276, "c": 1.51924, "d": 0.15000},
}


def write_text(folder: str, name: str, text: str) -> str:
    import os

    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path
