"""A plain-Python model of the report jobs, row by row, for comparing with the
Spark jobs on small tables. Slow and simple on purpose."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

VIN_RE = re.compile(r"^[0-9A-HJ-NPR-Z]{17}$")
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _no_constants(name):
    raise ValueError(name)


def strict_json(text):
    """(True, value) for one strict JSON value, else (False, None)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def java_double(x: float) -> str:
    """A double as Java's Double.toString writes it."""
    a = abs(x)
    if a == 0 or 1e-3 <= a < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    d = Decimal(repr(x)).normalize()
    sign, digits, _ = d.as_tuple()
    rest = "".join(map(str, digits[1:])) or "0"
    return f"{'-' if sign else ''}{digits[0]}.{rest}E{d.adjusted()}"


def member_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def classify(text):
    """(reason, vin, id, parsed object or None)."""
    ok, obj = strict_json(text)
    if not ok:
        return "not_json", None, None, None
    if obj is None:
        return "null_record", None, None, None
    if not isinstance(obj, dict):
        return "empty_vin", None, None, None
    vin = member_text(obj.get("vin"))
    if vin is None or vin == "":
        return "empty_vin", None, None, None
    rid = member_text(obj.get("id"))
    if rid is None or rid == "":
        return "empty_id", None, None, None
    return "accepted", vin, rid, obj


def utc(ts):
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


class Feed:
    """Classified report messages of one table."""

    def __init__(self, rows):
        self.rows = []
        for r in rows:
            reason, vin, rid, obj = classify(r["value"])
            self.rows.append({**r, "msg_ts": utc(r["msg_ts"]), "reason": reason, "vin": vin, "id": rid, "obj": obj})
        self.once = {}
        for r in self.rows:
            self.once.setdefault(r["msg_seq"], r)

    def accepted(self):
        return [r for r in self.rows if r["reason"] == "accepted"]

    def accepted_once(self):
        return [r for r in self.once.values() if r["reason"] == "accepted"]

    def current(self):
        best = {}
        for r in self.accepted():
            k = (r["vin"], r["id"])
            if k not in best or (r["msg_seq"], r["value"]) > (best[k]["msg_seq"], best[k]["value"]):
                best[k] = r
        return best

    # ---- expected results, as sets or multisets of tuples ----

    def classify_messages(self):
        return Counter((r["msg_seq"], r["reason"], r["vin"], r["id"]) for r in self.rows)

    def reject_reason_counts(self):
        out = {}
        for reason in ("accepted", "not_json", "null_record", "empty_vin", "empty_id"):
            rs = [r for r in self.rows if r["reason"] == reason]
            out[reason] = (len(rs), len({r["msg_seq"] for r in rs}))
        return Counter((k, *v) for k, v in out.items())

    def current_cells(self):
        return Counter((k[0], "cf1", k[1], r["value"], r["msg_seq"]) for k, r in self.current().items())

    def vehicle_last_report(self):
        by_vin = defaultdict(list)
        for r in self.accepted():
            by_vin[r["vin"]].append(r)
        out = Counter()
        for vin, rs in by_vin.items():
            top = max(rs, key=lambda r: r["msg_seq"])
            out[(vin, top["id"], top["msg_ts"], top["value"], len({r["id"] for r in rs}))] += 1
        return out

    def message_key_mismatch(self):
        out = Counter()
        for r in self.accepted_once():
            key, vin = r["msg_key"], r["vin"]
            if key is None:
                kind = "null_key"
            elif key == vin:
                continue
            elif key.translate(_LOWER) == vin.translate(_LOWER):
                kind = "case_only"
            else:
                kind = "different"
            out[(r["msg_seq"], key, vin, kind)] += 1
        return out

    def vin_format_audit(self):
        stats = {k: [0, set()] for k in ("standard", "fixable", "other")}
        for r in self.accepted_once():
            v = r["vin"]
            if VIN_RE.match(v):
                k = "standard"
            elif VIN_RE.match(v.strip(" ").translate(_UPPER)):
                k = "fixable"
            else:
                k = "other"
            stats[k][0] += 1
            stats[k][1].add(v)
        return Counter((k, m, len(s)) for k, (m, s) in stats.items())

    def report_id_form_audit(self):
        forms = {}
        for r in self.accepted_once():
            v = r["obj"]["id"]
            if isinstance(v, str):
                f = "digits" if re.fullmatch(r"[0-9]+", v) else "string"
            elif isinstance(v, int) and not isinstance(v, bool):
                f = "integer"
            elif isinstance(v, float):
                f = "decimal"
            else:
                f = "other"
            forms[r["msg_seq"]] = (f, r["id"])
        by_id = defaultdict(set)
        for f, i in forms.values():
            by_id[i].add(f)
        out = Counter()
        for f in ("digits", "string", "integer", "decimal", "other"):
            ids = {i for ff, i in forms.values() if ff == f}
            out[(f, sum(1 for ff, _ in forms.values() if ff == f), len(ids), sum(1 for i in ids if len(by_id[i]) > 1))] += 1
        return out

    def report_time_kind(self, obj):
        if "reportTime" not in obj:
            return "missing"
        v = obj["reportTime"]
        if v is None:
            return "null"
        if v == "":
            return "empty"
        if isinstance(v, str) and TIME_RE.match(v):
            try:
                dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                return "valid"
            except ValueError:
                pass
        return "malformed"

    def report_time_parse_audit(self):
        stats = {k: [0, set()] for k in ("missing", "null", "empty", "valid", "malformed")}
        for r in self.accepted_once():
            k = self.report_time_kind(r["obj"])
            stats[k][0] += 1
            stats[k][1].add(r["vin"])
        return Counter((k, m, len(s)) for k, (m, s) in stats.items())

    def lags(self):
        out = []
        for r in self.accepted_once():
            if self.report_time_kind(r["obj"]) != "valid":
                continue
            local = dt.datetime.strptime(r["obj"]["reportTime"], "%Y-%m-%d %H:%M:%S")
            made = local.replace(tzinfo=dt.timezone(dt.timedelta(hours=8)))
            out.append((r["msg_ts"].date(), (r["msg_ts"] - made).total_seconds()))
        return out

    def late_report_share(self):
        by_day = defaultdict(list)
        for d, lag in self.lags():
            by_day[d].append(lag)
        out = Counter()
        for d, ls in by_day.items():
            late = sum(1 for x in ls if x > 86400)
            out[(d, len(ls), late, sum(1 for x in ls if x < 0), late / len(ls))] += 1
        return out

    def payload_member_profile(self):
        stats = defaultdict(lambda: [0, 0, 0])
        for r in self.accepted_once():
            for k, v in r["obj"].items():
                s = stats[k]
                s[0] += 1
                s[1] += v is None
                s[2] += isinstance(v, str)
        return Counter((k, *s) for k, s in stats.items())

    def dtc_entries(self):
        out = []
        for (vin, rid), r in self.current().items():
            sl = r["obj"].get("sysList")
            if not isinstance(sl, list):
                continue
            for i, el in enumerate(sl):
                if not isinstance(el, dict) or not isinstance(el.get("dtcs"), list):
                    continue
                sys_ = el.get("sys") if isinstance(el.get("sys"), str) else None
                for j, d in enumerate(el["dtcs"]):
                    if not isinstance(d, dict):
                        continue
                    g = lambda k: d.get(k) if isinstance(d.get(k), str) else None
                    out.append((vin, rid, i, j, sys_, g("code"), g("status"), g("desc")))
        return out

    def fault_episodes(self):
        first = {}
        for r in self.accepted():
            k = (r["vin"], r["id"])
            first[k] = min(first.get(k, r["msg_seq"]), r["msg_seq"])
        scans = defaultdict(lambda: defaultdict(set))
        for k, r in self.current().items():
            sl = r["obj"].get("sysList")
            for el in sl if isinstance(sl, list) else []:
                if isinstance(el, dict) and isinstance(el.get("sys"), str):
                    codes = scans[(k[0], el["sys"])][(first[k], k[1])]
                    ds = el.get("dtcs")
                    codes |= {d["code"] for d in (ds if isinstance(ds, list) else [])
                              if isinstance(d, dict) and isinstance(d.get("code"), str)}
        out = Counter()
        for (vin, sys_), by_scan in scans.items():
            order = sorted(by_scan)
            for code in set().union(*by_scan.values()):
                run = []
                for at in [*order, None]:
                    if at is not None and code in by_scan[at]:
                        run.append(at)
                    elif run:
                        out[(vin, sys_, code, run[0][1], run[-1][1], len(run), at is not None)] += 1
                        run = []
        return out

    def dtc_code_frequency(self):
        by_code = defaultdict(list)
        for e in self.dtc_entries():
            if e[5] is not None:
                by_code[e[5]].append(e)
        return Counter(
            (c, len(es), len({(e[0], e[1]) for e in es}), len({e[0] for e in es}), sum(1 for e in es if e[6] == "current"))
            for c, es in by_code.items()
        )

    def top_fault_codes(self):
        vins = defaultdict(set)
        for e in self.dtc_entries():
            if e[4] is not None and e[5] is not None:
                vins[(e[4], e[5])].add(e[0])
        by_sys = defaultdict(list)
        for (s, c), vs in vins.items():
            by_sys[s].append((-len(vs), c.encode("utf-8"), c, len(vs)))
        out = Counter()
        for s, items in by_sys.items():
            for rank, it in enumerate(sorted(items)[:20], 1):
                out[(s, rank, it[2], it[3])] += 1
        return out

    def dtc_cooccurrence(self):
        sets = defaultdict(set)
        for e in self.dtc_entries():
            if e[5] is not None:
                sets[(e[0], e[1])].add(e[5])
        pairs = defaultdict(list)
        for (vin, _), codes in sets.items():
            cs = sorted(codes, key=lambda c: c.encode("utf-8"))
            for a in range(len(cs)):
                for b in range(a + 1, len(cs)):
                    pairs[(cs[a], cs[b])].append(vin)
        return Counter((a, b, len(v), len(set(v))) for (a, b), v in pairs.items() if len(v) >= 2)

    def sessions(self, gap=1800):
        by_vin = defaultdict(list)
        for r in self.accepted_once():
            by_vin[r["vin"]].append(r)
        out = Counter()
        for vin, rs in by_vin.items():
            rs.sort(key=lambda r: (r["msg_ts"], r["msg_seq"]))
            cur = [rs[0]]
            for r in rs[1:]:
                if (r["msg_ts"] - cur[-1]["msg_ts"]).total_seconds() > gap:
                    out[(vin, cur[0]["msg_ts"], cur[-1]["msg_ts"], len(cur), len({x["id"] for x in cur}))] += 1
                    cur = [r]
                else:
                    cur.append(r)
            out[(vin, cur[0]["msg_ts"], cur[-1]["msg_ts"], len(cur), len({x["id"] for x in cur}))] += 1
        return out

    def correction_history(self):
        sends = defaultdict(dict)
        for r in self.accepted():
            sends[(r["vin"], r["id"])][r["msg_seq"]] = r["value"]
        out = Counter()
        for (vin, rid), s in sends.items():
            if len(set(s.values())) < 2:
                continue
            last = max(s)
            out[(vin, rid, len(set(s.values())), len(s), min(s), last, s[last])] += 1
        return out

    def hourly_rejects(self):
        by_hour = defaultdict(Counter)
        for r in self.once.values():
            h = r["msg_ts"].replace(minute=0, second=0, microsecond=0)
            by_hour[h]["messages"] += 1
            by_hour[h][r["reason"]] += 1
        return Counter(
            (h, c["messages"], c["not_json"], c["null_record"], c["empty_vin"], c["empty_id"]) for h, c in by_hour.items()
        )

    def vehicle_positions(self):
        best = {}
        for (vin, rid), r in self.current().items():
            lat, lng = r["obj"].get("lat"), r["obj"].get("lng")
            num = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
            if not (num(lat) and num(lng)) or (lat == 0 and lng == 0):
                continue
            if vin not in best or r["msg_seq"] > best[vin][4]:
                best[vin] = (vin, rid, float(lat), float(lng), r["msg_seq"])
        return Counter(best.values())


def merge_serving(stored_rows, feed: Feed):
    """Per cell key the winning candidate: greatest (seq, value), store on a full tie."""
    best = {}
    for s in stored_rows:
        k = (s["row_key"], s["family"], s["qualifier"])
        cand = (s["seq"], s["value"], 1, "store")
        if k not in best or cand[:3] > best[k][:3]:
            best[k] = cand
    for r in feed.accepted():
        k = (r["vin"], "cf1", r["id"])
        cand = (r["msg_seq"], r["value"], 0, "stream")
        if k not in best or cand[:3] > best[k][:3]:
            best[k] = cand
    return Counter((*k, v[1], v[0], v[3]) for k, v in best.items())


_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_UPPER = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
