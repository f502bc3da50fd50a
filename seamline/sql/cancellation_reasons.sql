-- Cancelled orders of the second feed: the first of nine rules that matches gives the reason.
with kept as (
    select * from business_orders
    qualify row_number() over (
        partition by ORDERID
        order by cast(_LOADED_AT as timestamptz) desc, try_cast(UPDATEDATE as timestamptz) desc, _SOURCE_FILE desc) = 1
),
typed as (
    select ORDERID as order_id,
           SUBSTATUS as order_substatus,
           coalesce(lower(trim(CANCELREQUESTED)) = 'true', false) as requested,
           case when json_valid(DELIVERY) then json_extract_string(DELIVERY, '$.type') end as delivery_type,
           case when json_valid(DELIVERY) then try_cast(json_extract_string(DELIVERY, '$.dates.realDeliveryDate') as date) end as real_delivery_date,
           cast((try_cast(UPDATEDATE as timestamptz) at time zone 'UTC') + interval 3 hour as date) as updated_moscow
    from kept
    where STATUS = 'CANCELLED'
),
days as (
    select *, case when real_delivery_date is not null
                   then cast(date_diff('day', real_delivery_date, updated_moscow) as integer) end as days_at_pickup
    from typed
)
select order_id, order_substatus, days_at_pickup,
       case
           when order_substatus in ('PICKUP_EXPIRED', 'USER_HAS_NO_TIME_TO_PICKUP_ORDER') then 'stated_not_collected'
           when order_substatus in ('DELIVERY_SERVICE_UNDELIVERED', 'DELIVERY_SERVICE_FAILED', 'DELIVERY_PROBLEMS',
                                    'DELIVERY_NOT_MANAGED_REGION', 'WAREHOUSE_FAILED_TO_SHIP', 'DAMAGED_BOX',
                                    'SERVICE_FAULT', 'LOST', 'SORTING_CENTER_LOST', 'DELIVERY_SERVICE_LOST',
                                    'CANCELLED_COURIER_NOT_FOUND') then 'stated_failure'
           when order_substatus in ('USER_NOT_PAID', 'RESERVATION_EXPIRED', 'USER_WANTED_ANOTHER_PAYMENT_METHOD',
                                    'USER_FORGOT_TO_USE_BONUS') then 'payment_abandoned'
           when requested then 'buyer_request'
           when order_substatus in ('USER_REFUSED_PRODUCT', 'USER_REFUSED_QUALITY')
                and real_delivery_date is not null then 'stated_refusal'
           when real_delivery_date is null then 'no_evidence'
           when delivery_type = 'DELIVERY' then 'arrival_is_handover'
           when days_at_pickup <= 7 then 'within_storage_window'
           else 'after_storage_window'
       end as reason_rule,
       case
           when order_substatus in ('PICKUP_EXPIRED', 'USER_HAS_NO_TIME_TO_PICKUP_ORDER') then 'not_collected'
           when order_substatus in ('DELIVERY_SERVICE_UNDELIVERED', 'DELIVERY_SERVICE_FAILED', 'DELIVERY_PROBLEMS',
                                    'DELIVERY_NOT_MANAGED_REGION', 'WAREHOUSE_FAILED_TO_SHIP', 'DAMAGED_BOX',
                                    'SERVICE_FAULT', 'LOST', 'SORTING_CENTER_LOST', 'DELIVERY_SERVICE_LOST',
                                    'CANCELLED_COURIER_NOT_FOUND') then 'delivery_failed'
           when order_substatus in ('USER_NOT_PAID', 'RESERVATION_EXPIRED', 'USER_WANTED_ANOTHER_PAYMENT_METHOD',
                                    'USER_FORGOT_TO_USE_BONUS') then 'not_paid'
           when requested then 'cancelled_by_buyer'
           when order_substatus in ('USER_REFUSED_PRODUCT', 'USER_REFUSED_QUALITY')
                and real_delivery_date is not null then 'refused_at_handover'
           when real_delivery_date is null then 'unknown'
           when delivery_type = 'DELIVERY' then 'refused_at_handover'
           when days_at_pickup <= 7 then 'refused_at_handover'
           else 'not_collected'
       end as cancellation_reason,
       case
           when order_substatus in ('PICKUP_EXPIRED', 'USER_HAS_NO_TIME_TO_PICKUP_ORDER', 'DELIVERY_SERVICE_UNDELIVERED',
                                    'DELIVERY_SERVICE_FAILED', 'DELIVERY_PROBLEMS', 'DELIVERY_NOT_MANAGED_REGION',
                                    'WAREHOUSE_FAILED_TO_SHIP', 'DAMAGED_BOX', 'SERVICE_FAULT', 'LOST',
                                    'SORTING_CENTER_LOST', 'DELIVERY_SERVICE_LOST', 'CANCELLED_COURIER_NOT_FOUND',
                                    'USER_NOT_PAID', 'RESERVATION_EXPIRED', 'USER_WANTED_ANOTHER_PAYMENT_METHOD',
                                    'USER_FORGOT_TO_USE_BONUS') then false
           when requested then false
           when order_substatus in ('USER_REFUSED_PRODUCT', 'USER_REFUSED_QUALITY')
                and real_delivery_date is not null then false
           when real_delivery_date is null then false
           else true
       end as is_reason_inferred
from days
