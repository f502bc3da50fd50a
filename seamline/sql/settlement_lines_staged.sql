-- The five settlement appendices as one relation; repeated keys of the newest load are merged.
with typed as (
    select REPORT_MONTH as month_text,
           regexp_replace(split_part(_SOURCE_FILE, '/', -1), '\.[^.]*$', '') as event_type,
           PARTNER_ORDER_ID as order_id, SHOP_SKU as sku, WAREHOUSE_SKU as warehouse_sku,
           coalesce(try_strptime(trim(ORDER_DATE), '%d.%m.%Y')::date, null) as order_date,
           UNITS_SHIPPED, UNITS_DELIVERED, UNITS_UNREDEEMED, UNITS_RETURNED,
           SHIPPED_DATE, DELIVERED_DATE, UNREDEEMED_RECEIVED_DATE, RETURN_RECEIVED_DATE, LOST_RECEIVED_DATE,
           try_cast(trim(PRICE_AFTER_DISCOUNT) as decimal(18, 2)) as price_after_discount,
           try_cast(trim(TOTAL_AFTER_DISCOUNT) as decimal(18, 2)) as total_after_discount,
           try_cast(trim(TOTAL_DISCOUNT) as decimal(18, 2)) as total_discount,
           try_cast(trim(REDEEMED_AMOUNT) as decimal(18, 2)) as redeemed_amount,
           cast(_LOADED_AT as timestamptz) as loaded, _SOURCE_FILE as file
    from goods_realization
),
picked as (
    select *,
           case event_type when 'shipped' then UNITS_SHIPPED when 'delivered' then UNITS_DELIVERED
                           when 'unredeemed' then UNITS_UNREDEEMED when 'returned' then UNITS_RETURNED
                           when 'lost' then UNITS_SHIPPED end as units_text,
           case event_type when 'shipped' then SHIPPED_DATE when 'delivered' then DELIVERED_DATE
                           when 'unredeemed' then UNREDEEMED_RECEIVED_DATE when 'returned' then RETURN_RECEIVED_DATE
                           when 'lost' then LOST_RECEIVED_DATE end as date_text
    from typed
),
newest as (
    select * from picked
    qualify (loaded, file) = max((loaded, file)) over (partition by month_text, event_type, order_id, sku)
)
select try_cast(trim(month_text) || '-01' as date) as report_month,
       event_type, order_id, sku,
       max(warehouse_sku) as warehouse_sku,
       max(order_date) as order_date,
       cast(sum(try_cast(try_cast(trim(units_text) as decimal(38, 6)) as integer)) as integer) as event_units,
       max(try_strptime(trim(date_text), '%d.%m.%Y')::date) as event_date,
       cast(sum(price_after_discount) as decimal(18, 2)) as price_after_discount,
       cast(sum(total_after_discount) as decimal(18, 2)) as total_after_discount,
       cast(sum(total_discount) as decimal(18, 2)) as total_discount,
       cast(sum(redeemed_amount) as decimal(18, 2)) as redeemed_amount
from newest
group by month_text, event_type, order_id, sku
