"""Synthetic data for five customers, small enough to compute every expected value by hand."""

from subtide.sources import tables

FEED_CSV = """\
customer_id,industry,region,signup_date,plan_type,monthly_revenue,churned,renewal_date,sales_rep,usage_score,nps_score
c1,Retail,EU,2024-01-30,Pro,1.13,0,2025-01-30,r1,80,9
c2,Retail,NA,2024-01-30,Pro,1.14,1,2024-02-01,r2,10,1
c3,Health,EU,2024-01-31,Basic,10.00,1,not-a-date,r1,,
c4,Health,APAC,2024-02-01,Basic,20.00,1,2024-02-01,,50,5
c5,Media,EU,2024-02-02,Basic,90.00,1,2024-06-15,r2,40,7
"""

RAW_ROWS = {
    tables.USERS: """
        c1,2024-01-30,Retail,EU,r1
        c2,2024-01-30,Retail,NA,r2
        c3,2024-01-31,Health,EU,r1
        c4,2024-02-01,Health,APAC,
        c5,2024-02-02,Media,EU,r2
    """,
    tables.PLANS: """
        pro_m,Pro,1.14,monthly
        basic_m,Basic,20.00,monthly
    """,
    tables.SUBSCRIPTIONS: """
        sub_c1,c1,pro_m,2024-01-30,,active
        sub_c2,c2,pro_m,2024-01-30,2024-02-01,canceled
        sub_c3,c3,basic_m,2024-01-31,,canceled
        sub_c4,c4,basic_m,2024-02-01,2024-02-01,canceled
        sub_c5,c5,basic_m,2024-02-02,2024-06-15,canceled
    """,
    tables.NPS: """
        nps_c1,c1,2025-01-30,9
        nps_c2,c2,2024-02-01,1
        nps_c3,c3,2024-01-31,
        nps_c4,c4,2024-02-01,5
        nps_c5,c5,2024-06-15,7
    """,
    tables.USER_ATTRIBUTES: """
        c1,80,1.13,9,2024-02-04 23:59:59
        c2,10,1.14,1,2024-02-04 23:59:59
        c3,,10.00,,2024-02-04 23:59:59
        c4,50,20.00,5,2024-02-04 23:59:59
        c5,40,90.00,7,2024-02-04 23:59:59
    """,
    tables.EVENTS: """
        e1,c1,2024-01-30 09:00:00,login,{}
        e2,c1,2024-01-30 23:59:59,feature_used,"{""feature"":""search""}"
        e3,c2,2024-01-31 00:00:00,login,
        e4,c4,2024-01-31 12:00:00,login,{}
        e5,c1,2024-02-01 10:00:00,login,{}
        e6,c5,2024-02-01 11:00:00,feature_used,"{""feature"":null}"
        e7,c1,2024-02-04 08:00:00,login,{}
    """,
    tables.INVOICES: """
        i1,sub_c1,1.14,2024-01-01 09:00:00,2024-01-01 10:00:00,,
        i2,sub_c1,1.14,2024-02-01 09:00:00,2024-02-03 09:00:00,2024-02-02 09:00:00,declined
        i3,sub_c2,1.14,2024-02-01 09:00:00,,2024-02-02 09:00:00,declined
        i4,sub_c3,20.00,2024-02-01 09:00:00,,,
        i5,sub_c3,20.00,2024-02-02 09:00:00,2024-02-02 10:00:00,,
    """,
    tables.TICKETS: """
        t1,c2,2024-01-31 08:00:00,bug,2024-01-31 09:30:00,2
        t2,c2,2024-01-31 20:00:00,bug,,5
        t3,c3,2024-02-03 10:00:00,billing,,
    """,
}

KPI_DAILY = """
    2024-01-30,1,2,2,0,0.0,0,0,0.00
    2024-01-31,2,3,1,0,0.0,2,0,0.00
    2024-02-01,2,2,1,2,1.0,0,1,1.14
    2024-02-02,0,3,1,0,0.0,0,0,20.00
    2024-02-03,0,3,0,0,0.0,1,0,0.00
    2024-02-04,1,3,0,0,0.0,0,0,0.00
"""

DELIVERIES = {
    tables.EVENT_ACTIVITY.incoming: """
        late,c1,2024-02-04 23:59:59.999999,login,,1,2024-02-05
        n1,c1,2024-02-05 00:00:00,,,2,2024-02-05
        n1,c1,2024-02-05 00:00:00,,,2,2024-02-05
        n1,c1,2024-02-05 00:00:00,resent,,4,2024-02-05
        n1,c1,2024-02-05 00:00:00,first_sound,,3,2024-02-05
        e1,c1,2024-02-05 10:00:00,stored_already,,5,2024-02-05
        n2,stranger,2024-02-05 10:00:00,login,,6,2024-02-05
        n3,c2,,login,,7,2024-02-05
        n4,c2,2024-02-06 23:59:59.999999,login,,8,2024-02-07
        early,c2,2024-02-07 00:00:00,login,,9,2024-02-07
    """,
    tables.INVOICE_ACTIVITY.incoming: "j1,sub_c1,5.00,2024-02-06 09:00:00,,,,1,2024-02-06",
    tables.TICKET_ACTIVITY.incoming: "u1,c5,2024-02-05 09:00:00,,,,1,2024-02-06",
}
