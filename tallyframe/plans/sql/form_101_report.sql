-- Form 101 for January 2018 from balances and turnover per account and day, by ledger account.
WITH p AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) AS oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  FROM ft_posting_f WHERE (CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END) IS NOT NULL), v AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code
  FROM md_account_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)), r AS (SELECT * FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         currency_rk, reduced_cource, code_iso_num
  FROM md_exchange_rate_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)) r
  WHERE (SELECT count(*) FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) AS data_actual_date, (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) AS data_actual_end_date,
         currency_rk, reduced_cource, code_iso_num
  FROM md_exchange_rate_d
  WHERE (CASE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((data_actual_end_date IS NULL OR trim(data_actual_end_date) = '') OR (CASE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(data_actual_end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(data_actual_end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(data_actual_end_date), '%Y-%m-%d')::DATE END) IS NOT NULL)) s WHERE s.currency_rk = r.currency_rk AND s.data_actual_date = r.data_actual_date) = 1),
s AS (SELECT account_rk, coalesce(balance_out, 0) AS opening FROM (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) AS on_date, account_rk, currency_rk, balance_out
  FROM ft_balance_f WHERE (CASE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(on_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(on_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(on_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(on_date), '%Y-%m-%d')::DATE END) IS NOT NULL) WHERE on_date = DATE '2017-12-31'),
t AS (SELECT on_date, account_rk, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount FROM (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, coalesce(credit_amount, 0) AS credit_amount, 0.0 AS debet_amount FROM p
    UNION ALL
    SELECT oper_date, debet_account_rk, 0.0, coalesce(debet_amount, 0) FROM p)
  GROUP BY on_date, account_rk),
d AS (SELECT CAST(day AS DATE) AS on_date FROM generate_series(DATE '2017-12-31', DATE '2018-01-31', INTERVAL 1 DAY) g(day)),
cal AS (
  SELECT * FROM (
    SELECT v.account_rk, d.on_date, v.account_number, v.char_type, v.currency_rk, v.currency_code,
           row_number() OVER (PARTITION BY v.account_rk, d.on_date ORDER BY v.data_actual_date DESC,
             v.account_number ASC NULLS FIRST, v.char_type ASC NULLS FIRST, v.currency_rk ASC NULLS FIRST,
             v.currency_code ASC NULLS FIRST) AS rn
    FROM v JOIN d ON v.data_actual_date <= d.on_date AND d.on_date <= coalesce(v.data_actual_end_date, DATE '9999-12-31'))
  WHERE rn = 1),
rate AS (
  SELECT c.currency_rk, d.on_date,
         coalesce((SELECT r.reduced_cource FROM r WHERE r.currency_rk = c.currency_rk AND r.data_actual_date <= d.on_date
            AND d.on_date <= coalesce(r.data_actual_end_date, DATE '9999-12-31') ORDER BY r.data_actual_date DESC LIMIT 1), 1.0) AS rate
  FROM (SELECT DISTINCT currency_rk FROM cal) c, d),
daily AS (
  SELECT cal.account_rk, cal.on_date, substr(cal.account_number, 1, 5) AS ledger_account,
         coalesce(cal.currency_code IN ('810', '643'), false) AS is_local,
         CASE WHEN cal.on_date > DATE '2017-12-31' THEN coalesce(t.debet_amount, 0) * coalesce(rt.rate, 1.0) END AS deb_base,
         CASE WHEN cal.on_date > DATE '2017-12-31' THEN coalesce(t.credit_amount, 0) * coalesce(rt.rate, 1.0) END AS cre_base,
         coalesce(o.opening, 0) * coalesce((SELECT rate FROM rate WHERE rate.currency_rk IS NOT DISTINCT FROM cal.currency_rk AND rate.on_date = DATE '2017-12-31'), 1.0)
         + CASE cal.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END *
           coalesce((SELECT sum((t2.debet_amount - t2.credit_amount) * coalesce(r2.rate, 1.0)) FROM t t2
                     LEFT JOIN rate r2 ON r2.currency_rk IS NOT DISTINCT FROM cal.currency_rk AND r2.on_date = t2.on_date
                     WHERE t2.account_rk = cal.account_rk AND t2.on_date > DATE '2017-12-31' AND t2.on_date <= cal.on_date), 0) AS balance_base
  FROM cal
  LEFT JOIN s o ON o.account_rk = cal.account_rk
  LEFT JOIN t ON t.account_rk = cal.account_rk AND t.on_date = cal.on_date
  LEFT JOIN rate rt ON rt.currency_rk IS NOT DISTINCT FROM cal.currency_rk AND rt.on_date = cal.on_date),
facts AS (
  SELECT ledger_account, is_local,
         CASE WHEN on_date = DATE '2017-12-31' THEN balance_base END AS b_in,
         CASE WHEN on_date = DATE '2018-01-31' THEN balance_base END AS b_out,
         CASE WHEN on_date >= DATE '2018-01-01' THEN deb_base END AS deb,
         CASE WHEN on_date >= DATE '2018-01-01' THEN cre_base END AS cre
  FROM daily),
per_ledger AS (
  SELECT ledger_account, coalesce(sum(b_in) FILTER (WHERE is_local), 0) AS balance_in_local, coalesce(sum(b_in) FILTER (WHERE NOT is_local), 0) AS balance_in_foreign, coalesce(sum(b_in), 0) AS balance_in_total, coalesce(sum(deb) FILTER (WHERE is_local), 0) AS turn_deb_local, coalesce(sum(deb) FILTER (WHERE NOT is_local), 0) AS turn_deb_foreign, coalesce(sum(deb), 0) AS turn_deb_total, coalesce(sum(cre) FILTER (WHERE is_local), 0) AS turn_cre_local, coalesce(sum(cre) FILTER (WHERE NOT is_local), 0) AS turn_cre_foreign, coalesce(sum(cre), 0) AS turn_cre_total, coalesce(sum(b_out) FILTER (WHERE is_local), 0) AS balance_out_local, coalesce(sum(b_out) FILTER (WHERE NOT is_local), 0) AS balance_out_foreign, coalesce(sum(b_out), 0) AS balance_out_total
  FROM facts GROUP BY ledger_account),
chart AS (
  SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, chapter, characteristic FROM (
    SELECT *, row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS rn FROM (SELECT DISTINCT ledger_account, chapter, characteristic, (CASE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(start_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(start_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END) AS start_date, (CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END) AS end_date
  FROM md_ledger_account_s WHERE (CASE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(start_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(start_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END) IS NOT NULL AND ((end_date IS NULL OR trim(end_date) = '') OR (CASE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(trim(end_date), '%d.%m.%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(end_date), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END) IS NOT NULL))
    WHERE start_date <= DATE '2018-01-01' AND coalesce(end_date, DATE '9999-12-31') >= DATE '2018-01-01')
  WHERE rn = 1)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, c.chapter, l.ledger_account, c.characteristic,
       l.balance_in_local, l.balance_in_foreign, l.balance_in_total, l.turn_deb_local, l.turn_deb_foreign, l.turn_deb_total, l.turn_cre_local, l.turn_cre_foreign, l.turn_cre_total, l.balance_out_local, l.balance_out_foreign, l.balance_out_total
FROM per_ledger l LEFT JOIN chart c ON c.ledger_account = l.ledger_account
