-- Rows of every table that name CUST-007. Bytes are compared in hex, two digits each, letters in either case.
with letters as (
  select *, upper(regexp_extract(try(decode(value)), '"original_value"\s*:\s*"([0-9A-Fa-f]+)(?:"|$)', 1)) as payload from dead_letters
), named as (
  select 'customer_profiles' as table_name, regexp_matches(concat_ws(' ', customer_id, customer_name), '(?i)cust-007([^0-9]|$)') as gone from customer_profiles
  union all
  select 'customer_signups', regexp_matches(concat_ws(' ', customer_id, customer_name), '(?i)cust-007([^0-9]|$)') from customer_signups
  union all
  select 'raw_messages', regexp_matches(concat_ws(' ', hex(key), hex(value)), '(^| )([^ ][^ ])*[46]3[57]5[57]3[57]42D303037(3[^0-9]|[^3]|$)') from raw_messages
  union all
  select 'dead_letters', regexp_matches(concat_ws(' ', hex(key), hex(value), payload), '(^| )([^ ][^ ])*[46]3[57]5[57]3[57]42D303037(3[^0-9]|[^3]|$)') from letters
  union all
  select 'stored_readings', regexp_matches(customer_id, '(?i)cust-007([^0-9]|$)') from stored_readings
  union all
  select 'anomaly_log', regexp_matches(coalesce(customer_id, ''), '(?i)cust-007([^0-9]|$)') or coalesce(reading_id in (
    select id from stored_readings where regexp_matches(customer_id, '(?i)cust-007([^0-9]|$)')), false) from anomaly_log
  union all
  select 'metric_samples', regexp_matches(concat_ws(' ', instance, metric, labels), '(?i)cust-007([^0-9]|$)') from metric_samples
  union all
  select 'monitor_samples', regexp_matches(concat_ws(' ', instance, metric, labels), '(?i)cust-007([^0-9]|$)') from monitor_samples
)
select table_name, count(*) filter (gone) as removed, 0 as changed, count(*) filter (not gone) as kept from named group by table_name
union all
select 'dq_snapshots', 0, count(*) filter (named), count(*) filter (not named)
from (select regexp_matches(coalesce(customer_failures, ''), '(?i)cust-007([^0-9]|$)') as named from dq_snapshots)
