"""Delivered files become tables with every value as it was."""

import json
import tempfile

from roofline.plans.deliveries import land_deliveries, landed_rows


def test_values_survive_the_import(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up names with signs that CSV and JSON could trip over
    names = [" Centrum ", 'a "b", c', "back\\slash", "two\nlines", "'s-Graveland é", "", None, "\\", '"']
    with open(f"{folder}/r.csv", "w", encoding="utf-8", newline="") as f:
        f.write("bu_code,bu_naam,gm_code,gm_naam\n")
        for i, n in enumerate([*names, names[0]]):
            text = "" if n is None else '"' + n.replace('"', '""') + '"'
            f.write(f'BU{i % 9},{text},GM1,"Ede, Gld"\n')
    ring = [[0.1, 2.0], [123456.78900000001, 2.0], [5.0, 1e-7], [0.1, 2.0]]
    for name, key, geometry in (
        ("b", "bu_code", {"type": "Polygon", "coordinates": [ring]}),
        ("s", "kaartbladNr", {"coordinates": [[ring], [ring, ring]], "type": "MultiPolygon"}),
    ):
        rows = [
            {"type": "Feature", "geometry": geometry,
             "properties": {"more": [{}], key: f"{name}{i}", "bu_naam": n, "gm_naam": "Ede", "srid": 28992}}
            for i, n in enumerate(names)
        ]
        with open(f"{folder}/{name}.geojson", "w", encoding="utf-8") as f:
            json.dump({"features": rows, "type": "FeatureCollection"}, f, indent=1)
    t = land_deliveries(spark, f"{folder}/r.csv", f"{folder}/b.geojson", f"{folder}/s.geojson", f"{folder}/out")
    got = landed_rows(t).collect()
    register = sorted(((r.code, r.name, r.gm_code, r.gm_naam) for r in got if r.source == "registry"), key=repr)
    assert register == sorted(((f"BU{i % 9}", n, "GM1", "Ede, Gld") for i, n in enumerate([*names, names[0]])), key=repr)
    assert {r.code: r.name for r in got if r.source == "boundary"} == {f"b{i}": n for i, n in enumerate(names)}
    shapes = {r.source: [[[tuple(v) for v in r] for r in p] for p in r.geom] for r in got if r.geom}
    ring = [tuple(v) for v in ring]
    assert shapes == {"boundary": [[ring]], "sheet": [[ring], [ring, ring]]}
    assert all(r.name is None and r.srid == 28992 for r in got if r.source == "sheet")
