-- Catalogue snapshots typed: one row per SKU per snapshot date, newest load first.
with typed as (
    select try_cast(SNAPSHOT_DATE as date) as snapshot_date,
           json_extract_string(OFFER, '$.offerId') as sku,
           OFFER as o, MAPPING as m,
           cast(_LOADED_AT as timestamptz) as loaded, _SOURCE_FILE as file
    from offer_mappings
),
kept as (
    select * from typed
    qualify row_number() over (partition by snapshot_date, sku order by loaded desc, file desc, o desc) = 1
)
select snapshot_date, sku,
       json_extract_string(o, '$.name') as offer_name,
       json_extract_string(o, '$.vendorCode') as vendor_code,
       json_extract_string(o, '$.category') as category,
       json_extract_string(o, '$.groupId') as group_id,
       json_extract_string(o, '$.cardStatus') as card_status,
       coalesce(case lower(trim(json_extract_string(o, '$.archived'))) when 'true' then true
                                                                      when 'false' then false end, false) as is_archived,
       json_extract_string(o, '$.barcodes[0]') as barcode,
       try_cast(trim(json_extract_string(o, '$.basicPrice.value')) as decimal(18, 2)) as price,
       try_cast(trim(json_extract_string(o, '$.weightDimensions.length')) as decimal(10, 2)) as length_cm,
       try_cast(trim(json_extract_string(o, '$.weightDimensions.width')) as decimal(10, 2)) as width_cm,
       try_cast(trim(json_extract_string(o, '$.weightDimensions.height')) as decimal(10, 2)) as height_cm,
       try_cast(trim(json_extract_string(o, '$.weightDimensions.weight')) as decimal(10, 3)) as weight_kg,
       json_extract_string(m, '$.marketSku') as market_sku,
       json_extract_string(m, '$.marketCategoryName') as market_category_name
from kept
