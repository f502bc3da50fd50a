-- Unit-cost versions of the newest cost file only.
with newest as (
    select _SOURCE_FILE as file
    from cogs_by_sku
    order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc
    limit 1
)
select SKU as sku,
       cast(nullif(trim(VALID_FROM), '') as date) as valid_from,
       cast(nullif(trim(VALID_TO), '') as date) as valid_to,
       cast(nullif(trim(UNIT_COST), '') as decimal(18, 4)) as unit_cost,
       cast(nullif(trim(COST_MATERIALS), '') as decimal(18, 4)) as cost_materials,
       cast(nullif(trim(COST_MANUFACTURING), '') as decimal(18, 4)) as cost_manufacturing,
       cast(nullif(trim(COST_PRINT), '') as decimal(18, 4)) as cost_print,
       cast(nullif(trim(COST_LABEL), '') as decimal(18, 4)) as cost_label,
       cast(nullif(trim(COST_PACKAGING), '') as decimal(18, 4)) as cost_packaging,
       cast(nullif(trim(COST_SHIPPING), '') as decimal(18, 4)) as cost_shipping,
       cast(nullif(trim(COST_OTHER), '') as decimal(18, 4)) as cost_other,
       nullif(trim(COST_BASIS), '') as cost_basis,
       case lower(trim(IS_ESTIMATE)) when 'true' then true when 'false' then false end as is_estimate,
       case lower(trim(HAS_COST_BREAKDOWN)) when 'true' then true when 'false' then false end as has_cost_breakdown
from cogs_by_sku
where _SOURCE_FILE = (select file from newest)
