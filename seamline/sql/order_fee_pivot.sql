-- Per order: the eight named fee types as columns and a total over every type.
with latest as (
    select * from orders_stats
    qualify row_number() over (partition by ID order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc) = 1
),
fees as (
    select ID as order_id,
           json_extract_string(COMMISSIONS, '$[' || i || '].type') as fee_type,
           coalesce(try_cast(json_extract_string(COMMISSIONS, '$[' || i || '].actual') as decimal(18, 2)), 0) as amount
    from latest, range(cast(coalesce(json_array_length(COMMISSIONS), 0) as bigint)) as t(i)
)
select order_id,
       cast(sum(case when fee_type = 'FEE' then amount else 0 end) as decimal(18, 2)) as fee_commission,
       cast(sum(case when fee_type = 'DELIVERY_TO_CUSTOMER' then amount else 0 end) as decimal(18, 2)) as fee_delivery,
       cast(sum(case when fee_type = 'AUCTION_PROMOTION' then amount else 0 end) as decimal(18, 2)) as fee_boost,
       cast(sum(case when fee_type = 'PAYMENT_TRANSFER' then amount else 0 end) as decimal(18, 2)) as fee_payment_transfer,
       cast(sum(case when fee_type = 'AGENCY' then amount else 0 end) as decimal(18, 2)) as fee_agency,
       cast(sum(case when fee_type = 'CROSSREGIONAL_DELIVERY' then amount else 0 end) as decimal(18, 2)) as fee_crossregional,
       cast(sum(case when fee_type = 'RETURN_PROCESSING' then amount else 0 end) as decimal(18, 2)) as fee_return_processing,
       cast(sum(case when fee_type = 'LOYALTY_PARTICIPATION_FEE' then amount else 0 end) as decimal(18, 2)) as fee_loyalty,
       cast(sum(amount) as decimal(18, 2)) as fee_total
from fees
group by order_id
