-- Each SKU's row from the last catalogue snapshot that contained it.
with typed as (
    select try_cast(SNAPSHOT_DATE as date) as snapshot_date,
           json_extract_string(OFFER, '$.offerId') as sku,
           OFFER as offer_text,
           cast(_LOADED_AT as timestamptz) as loaded, _SOURCE_FILE as file
    from offer_mappings
),
per_day as (
    select * from typed
    qualify row_number() over (partition by snapshot_date, sku order by loaded desc, file desc, offer_text desc) = 1
),
last_seen as (
    select * from per_day
    qualify row_number() over (partition by sku order by snapshot_date desc) = 1
)
select sku,
       snapshot_date as last_snapshot_date,
       snapshot_date = (select max(snapshot_date) from typed) as is_in_catalogue,
       json_extract_string(offer_text, '$.name') as offer_name,
       json_extract_string(offer_text, '$.category') as category,
       coalesce(lower(json_extract_string(offer_text, '$.archived')) = 'true', false) as is_archived,
       try_cast(json_extract_string(offer_text, '$.basicPrice.value') as decimal(18, 2)) as price
from last_seen
