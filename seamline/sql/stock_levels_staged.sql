-- Daily stock report, one row per positive bucket of the newest load of each pair; an empty pair keeps one zero row.
with typed as (
    select try_cast(split_part(_SOURCE_FILE, '/', -2) as date) as snapshot_date,
           SHOP_SKU as reported_sku, ARTICLE as sku, WAREHOUSE as warehouse_name,
           try_cast(try_cast(trim(VALID) as decimal(38, 6)) as integer) as u_fit,
           try_cast(try_cast(trim(AVAILABLE_FOR_ORDER) as decimal(38, 6)) as integer) as u_available,
           try_cast(try_cast(trim(RESERVED) as decimal(38, 6)) as integer) as u_freeze,
           try_cast(try_cast(trim(QUARANTINE) as decimal(38, 6)) as integer) as u_quarantine,
           try_cast(try_cast(trim(DEFECT) as decimal(38, 6)) as integer) as u_defect,
           try_cast(try_cast(trim(EXPIRED) as decimal(38, 6)) as integer) as u_expired,
           try_cast(try_cast(trim(UTILIZATION) as decimal(38, 6)) as integer) as u_utilization,
           cast(_LOADED_AT as timestamptz) as loaded, _SOURCE_FILE as file
    from stock_reports
),
newest as (
    select * from typed
    qualify (loaded, file) = max((loaded, file)) over (partition by snapshot_date, reported_sku, warehouse_name)
),
merged as (
    select snapshot_date, reported_sku, warehouse_name, max(sku) as sku,
           sum(u_fit) as u_fit, sum(u_available) as u_available, sum(u_freeze) as u_freeze, sum(u_quarantine) as u_quarantine,
           sum(u_defect) as u_defect, sum(u_expired) as u_expired, sum(u_utilization) as u_utilization
    from newest
    group by snapshot_date, reported_sku, warehouse_name
),
buckets as (
    select snapshot_date, sku, reported_sku, warehouse_name, b.stock_type, b.units
    from merged,
         (values ('FIT'), ('AVAILABLE'), ('FREEZE'), ('QUARANTINE'), ('DEFECT'), ('EXPIRED'), ('UTILIZATION')) as v(kind),
         lateral (select kind as stock_type,
                         cast(case kind when 'FIT' then u_fit when 'AVAILABLE' then u_available when 'FREEZE' then u_freeze
                                        when 'QUARANTINE' then u_quarantine when 'DEFECT' then u_defect
                                        when 'EXPIRED' then u_expired else u_utilization end as integer) as units) as b
    where b.units > 0
)
select * from buckets
union all
select m.snapshot_date, m.sku, m.reported_sku, m.warehouse_name, null as stock_type, 0 as units
from merged as m
where not (coalesce(u_fit, 0) > 0 or coalesce(u_available, 0) > 0 or coalesce(u_freeze, 0) > 0
           or coalesce(u_quarantine, 0) > 0 or coalesce(u_defect, 0) > 0 or coalesce(u_expired, 0) > 0
           or coalesce(u_utilization, 0) > 0)
