-- Turnover report typed: report date from the folder, no-sales and not-billed markers as NULLs.
with typed as (
    select *, try_cast(split_part(_SOURCE_FILE, '/', -2) as date) as report_date
    from goods_turnover
),
kept as (
    select * from typed
    qualify row_number() over (
        partition by report_date, SHOP_SKU, MACROREGION_NAME
        order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc, ITEMS_ON_STOCK desc nulls last) = 1
)
select report_date,
       SHOP_SKU as sku,
       MACROREGION_NAME as cluster_name,
       case when TURNOVER = 'Нет продаж' then null else try_cast(trim(TURNOVER) as decimal(12, 6)) end as turnover_days,
       TURNOVER <> 'Нет продаж' as has_sales,
       case when trim(AMOUNT) = '-' then null else try_cast(trim(AMOUNT) as decimal(18, 2)) end as storage_amount,
       try_cast(trim(AVG_SOLD_ITEMS) as decimal(12, 6)) as avg_daily_units_sold,
       try_cast(try_cast(trim(ITEMS_ON_STOCK) as decimal(38, 6)) as integer) as units_on_stock,
       try_cast(trim(VOLUME) as decimal(10, 3)) as volume_l
from kept
