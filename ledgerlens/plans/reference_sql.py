"""Reference SQL (DuckDB dialect) for the named jobs, used to test them.

Each statement reads the six raw tables registered as views under their
names and states the job's result directly: the history is simulated one
load date at a time, the different-cities rule is a plain self-join and the
sequences are plain windows, so the SQL does not share the Spark jobs'
bucketing or compression.  Parameters are the defaults of the jobs.
"""

from __future__ import annotations

_STRIP_CLASS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL "
            f"ELSE regexp_replace({expr}, '^{_STRIP_CLASS}+|{_STRIP_CLASS}+$', '', 'g') END")


def _uuid(*parts: str) -> str:
    enc = ", ".join(f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts[1:])
    h = f"md5(concat_ws(chr(1), '{parts[0]}', {enc}))"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


def _load_date(col: str = "file_name") -> str:
    return f"CAST(try_strptime(regexp_extract({col}, '_(\\d{{8}})\\.[^._]+$', 1), '%d%m%Y') AS DATE)"


def _fio3(p: str = "") -> str:
    return (f"coalesce({p}last_name, '') || ' ' || coalesce({p}first_name, '') || ' ' || "
            f"coalesce({p}patronymic, '')")


def _scd2(name: str, batches: str, key: str, tracked: list[str]) -> str:
    cols = ", ".join(tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    diff = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    return f"""
{name}_chg AS (SELECT *, lag(d) OVER w AS p_d, {lags} FROM {batches}
               WINDOW w AS (PARTITION BY {key} ORDER BY d)),
{name}_v AS (SELECT {key}, {cols}, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS effective_from
             FROM {name}_chg WHERE p_d IS NULL OR {diff}),
{name} AS (SELECT {_uuid(name, key, "strftime(effective_from, '%Y-%m-%d %H:%M:%S')")} AS uuid, {key}, {cols},
                  effective_from,
                  coalesce(lead(effective_from) OVER w2, TIMESTAMP '2300-12-31 00:00:00') AS effective_to,
                  CAST(CASE WHEN lead(effective_from) OVER w2 IS NULL THEN 0 ELSE 1 END AS INTEGER) AS deleted_flg
           FROM {name}_v WINDOW w2 AS (PARTITION BY {key} ORDER BY effective_from))"""


def _snapshot(name: str, table: str, key: str) -> str:
    state = "coalesce(t.update_dt, t.create_dt)"
    return f"""
{name} AS (SELECT * EXCLUDE (rn) FROM (
    SELECT dd.d, t.*, row_number() OVER (PARTITION BY dd.d, t.{key}
                                         ORDER BY {state} DESC, (t.update_dt IS NOT NULL) DESC) AS rn
    FROM dates dd JOIN {table} t ON {state} < dd.d + INTERVAL 1 DAY) WHERE rn = 1)"""


AS_OF = "DATE '2021-03-30'"
RUN_DATE = "DATE '2021-03-30'"

_PASSPORT = "Заблокированный или просроченный паспорт"
_CONTRACT = "Недействующий договор"
_CITIES = "Операции в разных городах"
_GUESSING = "Попытка подбора суммы"


def _report_id(rule: str, *parts: str) -> str:
    return _uuid("rep_fraud", f"'{rule}'", "'2021-03-30'", *parts)


WAREHOUSE_CTES = f"""
WITH
dates AS (SELECT CAST(g AS DATE) AS d
          FROM generate_series(TIMESTAMP '2021-03-01', TIMESTAMP '2021-03-30', INTERVAL 1 DAY) t(g)),
txn_parsed AS (
  SELECT {_load_date()} AS load_date, file_name, line_no, transaction_id,
         CASE WHEN regexp_full_match(transaction_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
              THEN CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS transaction_date,
         regexp_replace(amount, '^([^,]*),', '\\1.') AS amt_s,
         card_num, oper_type, oper_result, terminal AS terminal_id
  FROM txn_feed),
txn_amount AS (
  SELECT *, CASE WHEN regexp_full_match(amt_s, '-?\\d+(\\.\\d+)?')
                  AND length(ltrim(regexp_extract(amt_s, '^-?(\\d+)', 1), '0')) <= 9
             THEN CAST(regexp_extract(amt_s, '^-?(\\d+)', 1) AS BIGINT) * 100
                  + CAST(left(rpad(regexp_extract(amt_s, '\\.(\\d+)$', 1), 3, '0'), 2) AS BIGINT)
                  + CASE WHEN substr(rpad(regexp_extract(amt_s, '\\.(\\d+)$', 1), 3, '0'), 3, 1) >= '5'
                         THEN 1 ELSE 0 END END AS cents
  FROM txn_parsed),
txn_lines AS (
  SELECT load_date, file_name, line_no, transaction_id, transaction_date,
         CASE WHEN cents < 10000000000 THEN CAST(
              CASE WHEN starts_with(amt_s, '-') THEN '-' ELSE '' END || CAST(cents // 100 AS VARCHAR) || '.'
              || lpad(CAST(cents % 100 AS VARCHAR), 2, '0') AS DECIMAL(10,2)) END AS amount,
         card_num, oper_type, oper_result, terminal_id
  FROM txn_amount),
txn_tagged AS (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 'missing_id'
                 WHEN transaction_date IS NULL THEN 'bad_date'
                 WHEN amount IS NULL THEN 'bad_amount'
                 WHEN card_num IS NULL OR oper_type IS NULL OR oper_result IS NULL OR terminal_id IS NULL
                   THEN 'missing_field'
                 WHEN length(card_num) > 20 OR length(oper_type) > 20 OR length(oper_result) > 20
                      OR length(terminal_id) > 20 THEN 'too_long' END AS reason
  FROM txn_lines),
txn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_date, line_no) AS rn
  FROM txn_tagged WHERE reason IS NULL),
stg_txn AS (
  SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal_id, load_date
  FROM txn_ranked WHERE rn = 1),
quarantine AS (
  SELECT file_name, line_no, transaction_id, load_date, reason FROM txn_tagged WHERE reason IS NOT NULL
  UNION ALL
  SELECT file_name, line_no, transaction_id, load_date, 'duplicate_id' FROM txn_ranked WHERE rn > 1),
term_rows AS (
  SELECT {_load_date()} AS load_date, file_name, line_no, terminal_id, terminal_type, terminal_city,
         terminal_address FROM terminal_feed),
term_staged AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address, load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, terminal_id ORDER BY line_no) AS rn FROM term_rows
    WHERE terminal_id IS NOT NULL AND terminal_type IS NOT NULL AND terminal_city IS NOT NULL
      AND terminal_address IS NOT NULL AND length(terminal_id) <= 20 AND length(terminal_type) <= 20
      AND length(terminal_city) <= 50 AND length(terminal_address) <= 255) WHERE rn = 1),
bl_rows AS (
  SELECT {_load_date()} AS load_date, file_name, line_no, "date" AS blacklist_date, passport FROM blacklist_feed),
bl_staged AS (
  SELECT passport, blacklist_date, load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY load_date, passport ORDER BY line_no) AS rn FROM bl_rows
    WHERE blacklist_date IS NOT NULL AND passport IS NOT NULL AND length(passport) <= 50) WHERE rn = 1),
{_snapshot("client_snap", "info_clients", "client_id")},
{_snapshot("account_snap", "info_accounts", "account")},
{_snapshot("card_snap", "info_cards", "card_num")},
term_batches AS (SELECT load_date AS d, * EXCLUDE (load_date) FROM term_staged
                 WHERE load_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-30'),
client_batches AS (
  SELECT d, client_id, last_name, first_name, patronymic, date_of_birth, {_strip("passport_num")} AS passport_num,
         passport_valid_to, phone FROM client_snap
  WHERE coalesce(length(client_id) <= 10, true) AND coalesce(length(last_name) <= 20, true)
    AND coalesce(length(first_name) <= 20, true) AND coalesce(length(patronymic) <= 20, true)
    AND coalesce(length({_strip("passport_num")}) <= 15, true) AND coalesce(length(phone) <= 16, true)),
account_batches AS (
  SELECT d, account AS account_id, valid_to, client AS client_id FROM account_snap
  WHERE client IS NOT NULL AND coalesce(length(account) <= 20, true) AND length(client) <= 10),
card_batches AS (
  SELECT d, {_strip("card_num")} AS card_num, account AS account_id FROM card_snap
  WHERE {_strip("card_num")} IS NOT NULL AND account IS NOT NULL AND length({_strip("card_num")}) <= 20
    AND length(account) <= 20),
{_scd2("dim_terminals", "term_batches", "terminal_id", ["terminal_type", "terminal_city", "terminal_address"])},
{_scd2("dim_clients", "client_batches", "client_id",
       ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"])},
{_scd2("dim_accounts", "account_batches", "account_id", ["valid_to", "client_id"])},
{_scd2("dim_cards", "card_batches", "card_num", ["account_id"])},
fact_txn AS (
  SELECT {_uuid("fact_transactions", "s.transaction_id")} AS uuid, s.transaction_id, s.transaction_date,
         CAST(s.amount AS DECIMAL(12,2)) AS amount, s.card_num, s.terminal_id, s.oper_type, s.oper_result,
         s.load_date
  FROM stg_txn s WHERE EXISTS (SELECT 1 FROM dim_cards c WHERE c.card_num = s.card_num
                                AND c.effective_from <= s.load_date + INTERVAL 1 DAY)),
unknown_txn AS (
  SELECT s.transaction_id, s.card_num, s.load_date FROM stg_txn s
  WHERE NOT EXISTS (SELECT 1 FROM dim_cards c WHERE c.card_num = s.card_num
                    AND c.effective_from <= s.load_date + INTERVAL 1 DAY)),
fact_bl AS (
  SELECT {_uuid("fact_passport_blacklist", "passport")} AS id, passport, blacklist_date, load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY passport ORDER BY load_date, line_no) AS rn FROM bl_rows
    WHERE blacklist_date IS NOT NULL AND passport IS NOT NULL AND length(passport) <= 15
      AND load_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-30') WHERE rn = 1),
lookup_cur AS (
  SELECT ca.card_num, a.account_id, a.valid_to AS account_valid_to, a.client_id, cl.last_name, cl.first_name,
         cl.patronymic, cl.passport_num, cl.passport_valid_to, cl.phone,
         ca.uuid AS cv, a.uuid AS av, cl.uuid AS clv
  FROM dim_cards ca JOIN dim_accounts a ON a.account_id = ca.account_id AND a.deleted_flg = 0
  JOIN dim_clients cl ON cl.client_id = a.client_id AND cl.deleted_flg = 0 WHERE ca.deleted_flg = 0),
lookup_all AS (
  SELECT ca.card_num, a.account_id, a.valid_to AS account_valid_to, a.client_id, cl.last_name, cl.first_name,
         cl.patronymic, cl.passport_num, cl.passport_valid_to, cl.phone,
         ca.uuid AS cv, a.uuid AS av, cl.uuid AS clv
  FROM dim_cards ca JOIN dim_accounts a ON a.account_id = ca.account_id
  JOIN dim_clients cl ON cl.client_id = a.client_id),
enriched AS (SELECT f.*, l.* EXCLUDE (card_num) FROM fact_txn f JOIN lookup_cur l ON l.card_num = f.card_num),
enriched_all AS (SELECT f.*, l.* EXCLUDE (card_num) FROM fact_txn f JOIN lookup_all l ON l.card_num = f.card_num),
r_passport AS (
  SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, last_name || ' ' || first_name AS fio,
         phone, '{_PASSPORT}' AS event_type, {AS_OF} AS report_dt, client_id, terminal_id, 'passport' AS rule,
         {_report_id("passport", "transaction_id", "cv", "av", "clv")} AS report_id
  FROM enriched WHERE passport_num IN (SELECT passport FROM fact_bl) OR passport_valid_to < {AS_OF}),
r_passport_lit AS (
  SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, last_name || ' ' || first_name AS fio,
         phone, '{_PASSPORT}' AS event_type, {AS_OF} AS report_dt,
         {_report_id("passport", "transaction_id", "cv", "av", "clv")} AS report_id
  FROM enriched_all WHERE passport_num IS NOT NULL OR passport_valid_to < {AS_OF}),
r_contract AS (
  SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, {_fio3()} AS fio, phone,
         '{_CONTRACT}' AS event_type, {AS_OF} AS report_dt, client_id, terminal_id, 'contract' AS rule,
         {_report_id("contract", "transaction_id", "cv", "av", "clv")} AS report_id
  FROM enriched WHERE account_valid_to < {AS_OF}),
r_contract_lit AS (
  SELECT transaction_id, transaction_date AS event_dt, passport_num AS passport, {_fio3()} AS fio, phone,
         '{_CONTRACT}' AS event_type, {AS_OF} AS report_dt,
         {_report_id("contract", "transaction_id", "cv", "av", "clv")} AS report_id
  FROM enriched_all WHERE account_valid_to < {AS_OF}),
g_seq AS (
  SELECT *, lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2, lag(transaction_date) OVER w AS t1,
         lead(oper_result) OVER w AS nr
  FROM fact_txn WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)),
g_seq_lit AS (
  SELECT *, lag(amount, 1) OVER w AS a1, lag(amount, 2) OVER w AS a2, lag(transaction_date) OVER w AS t1,
         lead(oper_result) OVER w AS nr
  FROM fact_txn WINDOW w AS (ORDER BY transaction_date, transaction_id)),
r_guessing AS (
  SELECT g.transaction_id, g.transaction_date AS event_dt, l.passport_num AS passport, {_fio3("l.")} AS fio,
         l.phone, '{_GUESSING}' AS event_type, {AS_OF} AS report_dt, l.client_id, g.terminal_id,
         'guessing' AS rule, {_report_id("guessing", "g.transaction_id", "l.cv", "l.av", "l.clv")} AS report_id
  FROM g_seq g JOIN lookup_cur l ON l.card_num = g.card_num
  WHERE g.a2 > g.a1 AND g.a1 > g.amount AND g.transaction_date <= g.t1 + INTERVAL 20 MINUTE AND g.nr = 'SUCCESS'),
r_guessing_lit AS (
  SELECT g.transaction_id, g.transaction_date AS event_dt, l.passport_num AS passport, {_fio3("l.")} AS fio,
         l.phone, '{_GUESSING}' AS event_type, {AS_OF} AS report_dt,
         {_report_id("guessing", "g.transaction_id", "l.cv", "l.av", "l.clv")} AS report_id
  FROM g_seq_lit g JOIN lookup_all l ON l.card_num = g.card_num
  WHERE g.a2 > g.a1 AND g.a1 > g.amount AND g.transaction_date >= g.t1 - INTERVAL 20 MINUTE AND g.nr = 'SUCCESS'),
located AS (
  SELECT e.*, t.terminal_city, t.terminal_address FROM enriched e
  JOIN dim_terminals t ON t.terminal_id = e.terminal_id AND t.deleted_flg = 0),
r_cities AS (
  SELECT a.transaction_id, b.transaction_id AS next_transaction_id, a.transaction_date AS event_dt,
         a.passport_num AS passport, {_fio3("a.")} AS fio, a.phone, '{_CITIES}' AS event_type,
         {AS_OF} AS report_dt, a.terminal_address AS source_terminal_address,
         b.terminal_address AS destination_terminal_address, a.client_id, a.terminal_id, 'cities' AS rule,
         a.terminal_city AS source_city, b.terminal_city AS destination_city,
         {_report_id("cities", "a.transaction_id", "b.transaction_id")} AS report_id
  FROM located a JOIN located b ON a.client_id = b.client_id AND a.terminal_city <> b.terminal_city
   AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR),
report AS (
  SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_passport
  UNION ALL SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_contract
  UNION ALL SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_guessing),
hits AS (
  SELECT transaction_id, client_id, terminal_id, event_dt, rule FROM r_passport
  UNION ALL SELECT transaction_id, client_id, terminal_id, event_dt, rule FROM r_contract
  UNION ALL SELECT transaction_id, client_id, terminal_id, event_dt, rule FROM r_guessing
  UNION ALL SELECT transaction_id, client_id, terminal_id, event_dt, rule FROM r_cities),
day_txn AS (SELECT * FROM txn_lines WHERE file_name = 'transactions_30032021.txt'),
day_term AS (SELECT * FROM term_rows WHERE file_name = 'terminals_30032021.xlsx'),
day_bl AS (SELECT * FROM bl_rows WHERE file_name = 'passport_blacklist_30032021.xlsx'),
day_clients AS (SELECT * EXCLUDE (d, passport_num), {_strip("passport_num")} AS passport_num
                FROM client_snap WHERE d = {RUN_DATE}),
day_accounts AS (SELECT account AS account_id, valid_to, client AS client_id, create_dt, update_dt
                 FROM account_snap WHERE d = {RUN_DATE}),
day_cards AS (SELECT {_strip("card_num")} AS card_num, account AS account_id, create_dt, update_dt,
                     card_num AS stored_card_num FROM card_snap WHERE d = {RUN_DATE}),
chk_not_null AS (
  SELECT 'txn_feed' AS table_name, c.column_name, file_name || ':' || CAST(line_no AS VARCHAR) AS row_ref
  FROM day_txn, (SELECT unnest(['transaction_id', 'transaction_date', 'amount', 'card_num', 'oper_type',
                                'oper_result', 'terminal']) AS column_name) c
  WHERE CASE c.column_name WHEN 'transaction_id' THEN transaction_id IS NULL
             WHEN 'transaction_date' THEN transaction_date IS NULL WHEN 'amount' THEN amount IS NULL
             WHEN 'card_num' THEN card_num IS NULL WHEN 'oper_type' THEN oper_type IS NULL
             WHEN 'oper_result' THEN oper_result IS NULL ELSE terminal_id IS NULL END
  UNION ALL
  SELECT 'terminal_feed', c.column_name, file_name || ':' || CAST(line_no AS VARCHAR)
  FROM day_term, (SELECT unnest(['terminal_id', 'terminal_type', 'terminal_city', 'terminal_address'])
                  AS column_name) c
  WHERE CASE c.column_name WHEN 'terminal_id' THEN terminal_id IS NULL WHEN 'terminal_type' THEN terminal_type IS NULL
             WHEN 'terminal_city' THEN terminal_city IS NULL ELSE terminal_address IS NULL END
  UNION ALL
  SELECT 'blacklist_feed', 'date', file_name || ':' || CAST(line_no AS VARCHAR) FROM day_bl WHERE blacklist_date IS NULL
  UNION ALL
  SELECT 'blacklist_feed', 'passport', file_name || ':' || CAST(line_no AS VARCHAR) FROM day_bl WHERE passport IS NULL
  UNION ALL
  SELECT 'info_accounts', 'client', account_id FROM day_accounts WHERE client_id IS NULL
  UNION ALL
  SELECT 'info_cards', 'account', stored_card_num FROM day_cards WHERE account_id IS NULL),
len_src AS (
  SELECT 'txn_feed' AS table_name, file_name || ':' || CAST(line_no AS VARCHAR) AS row_ref,
         [('card_num', card_num, 20), ('oper_type', oper_type, 20), ('oper_result', oper_result, 20),
          ('terminal', terminal_id, 20)] AS vals FROM day_txn
  UNION ALL SELECT 'terminal_feed', file_name || ':' || CAST(line_no AS VARCHAR),
         [('terminal_id', terminal_id, 20), ('terminal_type', terminal_type, 20), ('terminal_city', terminal_city, 50),
          ('terminal_address', terminal_address, 255)] FROM day_term
  UNION ALL SELECT 'blacklist_feed', file_name || ':' || CAST(line_no AS VARCHAR),
         [('passport', passport, 50), ('passport_fact', passport, 15)] FROM day_bl
  UNION ALL SELECT 'info_clients', client_id,
         [('client_id', client_id, 10), ('last_name', last_name, 20), ('first_name', first_name, 20),
          ('patronymic', patronymic, 20), ('passport_num', passport_num, 15), ('phone', phone, 16)] FROM day_clients
  UNION ALL SELECT 'info_accounts', account_id, [('account', account_id, 20), ('client', client_id, 10)]
         FROM day_accounts
  UNION ALL SELECT 'info_cards', stored_card_num, [('card_num', card_num, 20), ('account', account_id, 20)]
         FROM day_cards),
chk_lengths AS (
  SELECT table_name, v[1] AS column_name, row_ref, CAST(length(v[2]) AS INTEGER) AS length
  FROM (SELECT table_name, row_ref, unnest(vals) AS v FROM len_src) WHERE length(v[2]) > v[3]),
chk_unique AS (
  SELECT 'txn_feed' AS table_name, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS key_value,
         count(*) AS occurrences FROM day_txn WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL SELECT 'terminal_feed', 'terminal_id', terminal_id, count(*) FROM day_term
         WHERE terminal_id IS NOT NULL GROUP BY terminal_id HAVING count(*) > 1
  UNION ALL SELECT 'blacklist_feed', 'passport', passport, count(*) FROM day_bl
         WHERE passport IS NOT NULL GROUP BY passport HAVING count(*) > 1
  UNION ALL SELECT 'info_clients', 'passport_num', passport_num, count(*) FROM day_clients
         WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(*) > 1
  UNION ALL SELECT 'info_cards', 'card_num', card_num, count(*) FROM day_cards
         WHERE card_num IS NOT NULL GROUP BY card_num HAVING count(*) > 1),
chk_refs AS (
  SELECT card_num, account_id FROM day_cards c WHERE account_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM day_accounts a WHERE a.account_id = c.account_id))
"""

_FINAL = {
    "read_transaction_drops": "SELECT * FROM txn_lines",
    "read_terminal_drops": "SELECT * FROM term_rows",
    "read_blacklist_drops": "SELECT * FROM bl_rows",
    "read_dated_drops": """
        SELECT f.feed, d.d AS load_date, CAST(count(x.file_name) AS BIGINT) AS lines
        FROM dates d CROSS JOIN (VALUES ('transactions'), ('terminals'), ('passport_blacklist')) f(feed)
        LEFT JOIN (SELECT file_name FROM txn_feed UNION ALL SELECT file_name FROM terminal_feed
                   UNION ALL SELECT file_name FROM blacklist_feed) x
          ON x.file_name = CASE f.feed WHEN 'transactions' THEN 'transactions_' || strftime(d.d, '%d%m%Y') || '.txt'
                                       WHEN 'terminals' THEN 'terminals_' || strftime(d.d, '%d%m%Y') || '.xlsx'
                                       ELSE 'passport_blacklist_' || strftime(d.d, '%d%m%Y') || '.xlsx' END
        GROUP BY ALL""",
    "stage_transactions": "SELECT * FROM stg_txn",
    "quarantine_transactions": "SELECT * FROM quarantine",
    "stage_terminals": f"SELECT * FROM term_staged WHERE load_date = {RUN_DATE}",
    "stage_blacklist": f"SELECT * FROM bl_staged WHERE load_date = {RUN_DATE}",
    "stage_clients": """SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
                               passport_valid_to, phone, create_dt, update_dt FROM day_clients""",
    "stage_accounts": "SELECT * FROM day_accounts",
    "stage_cards": "SELECT card_num, account_id, create_dt, update_dt FROM day_cards",
    "scd2_terminals": "SELECT * FROM dim_terminals",
    "scd2_clients": "SELECT * FROM dim_clients",
    "scd2_accounts": "SELECT * FROM dim_accounts",
    "scd2_cards": "SELECT * FROM dim_cards",
    "dim_clients_as_of": """
        SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
               effective_from FROM dim_clients
        WHERE effective_from <= TIMESTAMP '2021-03-15 12:00:00' AND TIMESTAMP '2021-03-15 12:00:00' < effective_to""",
    "upsert_blacklist": """
        SELECT passport, arg_max(blacklist_date, load_date) AS blacklist_date, min(load_date) AS first_load_date,
               max(load_date) AS last_load_date
        FROM bl_staged WHERE length(passport) <= 15 AND load_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-30'
        GROUP BY passport""",
    "fact_transactions": "SELECT * FROM fact_txn",
    "unknown_card_transactions": "SELECT * FROM unknown_txn",
    "fact_blacklist": "SELECT * FROM fact_bl",
    "enrich_transactions": """
        SELECT transaction_id, transaction_date, amount, card_num, terminal_id, oper_type, oper_result, account_id,
               account_valid_to, client_id, last_name, first_name, patronymic, passport_num, passport_valid_to, phone
        FROM enriched""",
    "blacklisted_clients": """
        SELECT c.client_id, c.passport_num, b.blacklist_date, b.load_date
        FROM dim_clients c JOIN fact_bl b ON b.passport = c.passport_num WHERE c.deleted_flg = 0""",
    "fraud_passport": "SELECT transaction_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_passport",
    "fraud_passport_literal":
        "SELECT transaction_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_passport_lit",
    "fraud_contract": "SELECT transaction_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_contract",
    "fraud_contract_literal":
        "SELECT transaction_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_contract_lit",
    "fraud_guessing": "SELECT transaction_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_guessing",
    "fraud_guessing_literal":
        "SELECT transaction_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_guessing_lit",
    "fraud_cities": """
        SELECT transaction_id, next_transaction_id, event_dt, passport, fio, phone, event_type, report_dt,
               source_terminal_address, destination_terminal_address FROM r_cities""",
    "fraud_report": "SELECT * FROM report",
    "fraud_report_literal": """
        SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_passport_lit
        UNION ALL SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_contract_lit
        UNION ALL SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_guessing_lit""",
    "fraud_report_with_cities": """
        SELECT * FROM report
        UNION ALL SELECT report_id, event_dt, passport, fio, phone, event_type, report_dt FROM r_cities""",
    "report_null_contacts": """
        SELECT event_dt, event_type, passport, fio, phone,
               concat_ws(',', CASE WHEN passport IS NULL THEN 'passport' END, CASE WHEN fio IS NULL THEN 'fio' END,
                         CASE WHEN phone IS NULL THEN 'phone' END) AS missing
        FROM report WHERE passport IS NULL OR fio IS NULL OR phone IS NULL""",
    "fraud_rule_overlap": """
        SELECT transaction_id, CAST(count(*) AS INTEGER) AS rules, string_agg(rule, ',' ORDER BY rule) AS rule_list
        FROM (SELECT DISTINCT transaction_id, rule FROM hits) GROUP BY transaction_id HAVING count(*) >= 2""",
    "fraud_hits_by_client": """
        SELECT client_id, count(*) FILTER (WHERE rule = 'passport') AS passport_hits,
               count(*) FILTER (WHERE rule = 'contract') AS contract_hits,
               count(*) FILTER (WHERE rule = 'guessing') AS guessing_hits,
               count(*) FILTER (WHERE rule = 'cities') AS cities_hits, count(*) AS total_hits,
               min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
        FROM hits GROUP BY client_id""",
    "fraud_hits_by_city_day": """
        SELECT t.terminal_city, CAST(h.event_dt AS DATE) AS event_date, h.rule, count(*) AS hits
        FROM hits h LEFT JOIN dim_terminals t ON t.terminal_id = h.terminal_id AND t.deleted_flg = 0
        GROUP BY ALL""",
    "late_transactions": """
        SELECT transaction_id, transaction_date, load_date,
               CAST(date_diff('day', CAST(transaction_date AS DATE), load_date) AS INTEGER) AS days_late
        FROM stg_txn WHERE load_date > CAST(transaction_date AS DATE)""",
    "conflicting_transaction_repeats": """
        SELECT transaction_id, count(*) AS lines,
               count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal_id)) AS versions,
               min(load_date) AS first_load_date, max(load_date) AS last_load_date
        FROM txn_lines WHERE transaction_id IS NOT NULL GROUP BY transaction_id
        HAVING count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal_id)) > 1""",
    "daily_feed_volume": """
        SELECT l.load_date, l.lines, coalesce(s.staged, 0) AS staged, coalesce(q.quarantined, 0) AS quarantined,
               coalesce(s.late, 0) AS late, CAST(coalesce(s.amount_total, 0) AS DECIMAL(22,2)) AS amount_total
        FROM (SELECT load_date, count(*) AS lines FROM txn_lines GROUP BY 1) l
        LEFT JOIN (SELECT load_date, count(*) AS staged,
                          count(*) FILTER (WHERE CAST(transaction_date AS DATE) < load_date) AS late,
                          sum(amount) AS amount_total FROM stg_txn GROUP BY 1) s USING (load_date)
        LEFT JOIN (SELECT load_date, count(*) AS quarantined FROM quarantine GROUP BY 1) q USING (load_date)""",
    "terminal_snapshot_gaps": """
        SELECT t.terminal_id, f.load_date AS missing_date
        FROM (SELECT terminal_id, min(load_date) AS lo, max(load_date) AS hi FROM term_rows
              WHERE terminal_id IS NOT NULL GROUP BY 1) t
        JOIN (SELECT DISTINCT load_date FROM term_rows) f ON f.load_date > t.lo AND f.load_date < t.hi
        WHERE NOT EXISTS (SELECT 1 FROM term_rows r WHERE r.terminal_id = t.terminal_id AND r.load_date = f.load_date)""",
    "terminal_moves": """
        SELECT terminal_id, changed_at, old_city, new_city, old_address, new_address FROM (
          SELECT terminal_id, effective_from AS changed_at, lag(terminal_city) OVER w AS old_city,
                 terminal_city AS new_city, lag(terminal_address) OVER w AS old_address,
                 terminal_address AS new_address, row_number() OVER w AS rn
          FROM dim_terminals WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from))
        WHERE rn > 1 AND (old_city IS DISTINCT FROM new_city OR old_address IS DISTINCT FROM new_address)""",
    "card_reassignments": """
        SELECT m.card_num, m.changed_at, m.old_account_id, m.new_account_id,
               CASE WHEN o.client_id IS NULL OR n.client_id IS NULL THEN NULL
                    ELSE o.client_id = n.client_id END AS same_client
        FROM (SELECT card_num, effective_from AS changed_at, lag(account_id) OVER w AS old_account_id,
                     account_id AS new_account_id, row_number() OVER w AS rn
              FROM dim_cards WINDOW w AS (PARTITION BY card_num ORDER BY effective_from)) m
        LEFT JOIN dim_accounts o ON o.account_id = m.old_account_id AND o.effective_from <= m.changed_at
             AND m.changed_at < o.effective_to
        LEFT JOIN dim_accounts n ON n.account_id = m.new_account_id AND n.effective_from <= m.changed_at
             AND m.changed_at < n.effective_to
        WHERE m.rn > 1 AND m.old_account_id IS DISTINCT FROM m.new_account_id""",
    "passport_shared_by_clients": """
        SELECT passport_num, count(DISTINCT client_id) AS clients,
               string_agg(DISTINCT client_id, ',' ORDER BY client_id) AS client_ids
        FROM day_clients WHERE passport_num IS NOT NULL GROUP BY 1 HAVING count(DISTINCT client_id) >= 2""",
    "card_velocity": """
        SELECT transaction_id, card_num, transaction_date,
               count(*) OVER h AS ops_1h, CAST(sum(amount) OVER h AS DECIMAL(22,2)) AS amount_1h,
               count(*) OVER d AS ops_24h, CAST(sum(amount) OVER d AS DECIMAL(22,2)) AS amount_24h
        FROM fact_txn
        WINDOW h AS (PARTITION BY card_num ORDER BY transaction_date
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
               d AS (PARTITION BY card_num ORDER BY transaction_date
                     RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)""",
    "cards_exposed_by_terminal": """
        SELECT f.terminal_id, count(DISTINCT f.card_num) AS cards,
               count(DISTINCT f.card_num) FILTER (WHERE CAST(f.transaction_date AS DATE) < h.hit_day) AS exposed_cards
        FROM fact_txn f LEFT JOIN (
          SELECT card_num, CAST(min(event_dt) AS DATE) AS hit_day
          FROM r_guessing JOIN fact_txn USING (transaction_id) GROUP BY 1) h USING (card_num)
        GROUP BY 1""",
    "turnover_by_city_day": """
        SELECT CAST(f.transaction_date AS DATE) AS event_date, t.terminal_city, f.oper_type, count(*) AS operations,
               CAST(sum(f.amount) AS DECIMAL(22,2)) AS amount_total
        FROM fact_txn f LEFT JOIN dim_terminals t ON t.terminal_id = f.terminal_id
             AND t.effective_from <= f.load_date + INTERVAL 1 DAY AND f.load_date + INTERVAL 1 DAY < t.effective_to
        WHERE f.oper_result = 'SUCCESS' GROUP BY ALL""",
    "load_accounts_with_defaults": """
        SELECT 'stg_accounts' AS table_name, account_id, valid_to, client_id,
               TIMESTAMP '2021-03-31 00:00:00' AS create_dt, update_dt, CAST(NULL AS TIMESTAMP) AS effective_from,
               CAST(NULL AS TIMESTAMP) AS effective_to, CAST(NULL AS INTEGER) AS deleted_flg FROM day_accounts
        UNION ALL
        SELECT 'dim_accounts', account_id, valid_to, client_id, NULL, NULL, TIMESTAMP '2021-03-31 00:00:00',
               TIMESTAMP '2300-12-31 00:00:00', 0 FROM day_accounts
        WHERE client_id IS NOT NULL AND length(client_id) <= 10 AND length(account_id) <= 20""",
    "check_not_null": "SELECT * FROM chk_not_null",
    "check_lengths": "SELECT * FROM chk_lengths",
    "dimension_change_summary": """
SELECT d.load_date, t.table_name, count(*) FILTER (WHERE v.effective_from = d.load_date + INTERVAL 1 DAY) AS opened,
       count(*) FILTER (WHERE v.effective_to = d.load_date + INTERVAL 1 DAY) AS closed
FROM (SELECT CAST(unnest(generate_series(DATE '2021-03-01', DATE '2021-03-30', INTERVAL 1 DAY)) AS DATE) AS load_date) d
CROSS JOIN (SELECT unnest(['dim_terminals', 'dim_clients', 'dim_accounts', 'dim_cards']) AS table_name) t
LEFT JOIN (SELECT 'dim_terminals' AS table_name, effective_from, effective_to FROM dim_terminals
  UNION ALL SELECT 'dim_clients', effective_from, effective_to FROM dim_clients
  UNION ALL SELECT 'dim_accounts', effective_from, effective_to FROM dim_accounts
  UNION ALL SELECT 'dim_cards', effective_from, effective_to FROM dim_cards) v ON v.table_name = t.table_name
GROUP BY ALL""",
    "check_unique_keys": "SELECT * FROM chk_unique",
    "check_references": "SELECT * FROM chk_refs",
    "check_stored_keys": """
        SELECT 'txn_feed' AS table_name, 'transaction_id' AS column_name, CAST(l.transaction_id AS VARCHAR) AS key_value,
               count(*) AS occurrences, s.load_date AS stored_load_date
        FROM txn_lines l JOIN stg_txn s USING (transaction_id)
        WHERE l.load_date = DATE '2021-03-30' AND s.load_date < DATE '2021-03-30' GROUP BY l.transaction_id, s.load_date
        UNION ALL
        SELECT 'blacklist_feed', 'passport', r.passport, count(*), b.load_date
        FROM bl_rows r JOIN fact_bl b USING (passport)
        WHERE r.load_date = DATE '2021-03-30' AND b.load_date < DATE '2021-03-30' GROUP BY r.passport, b.load_date""",
    "check_constraints": """
        SELECT table_name, rule, column_name, count(*) AS findings FROM (
          SELECT table_name, 'not_null' AS rule, column_name FROM chk_not_null
          UNION ALL SELECT table_name, 'unique', column_name FROM chk_unique
          UNION ALL SELECT table_name, 'length', column_name FROM chk_lengths
          UNION ALL SELECT 'info_cards', 'references', 'account' FROM chk_refs) GROUP BY ALL""",
    "check_flag_domain": """
        SELECT 'dim_cards' AS table_name, card_num AS business_key, effective_from, deleted_flg FROM dim_cards
        WHERE deleted_flg NOT IN (0, 1)""",
}


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB statement over the raw tables."""
    return {name: WAREHOUSE_CTES + final for name, final in _FINAL.items()}
