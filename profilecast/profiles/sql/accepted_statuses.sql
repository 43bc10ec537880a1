-- The statuses that the rules accept per column. `is_enrolled` marks those of a running course.
WITH kdt(status, is_enrolled) AS (
    VALUES ('최종합류', true), ('최종합류 D1', true), ('취업 준비중', false), ('취업 모수 제외', false),
        ('취업포기', false), ('지원중', false), ('취업보류', false), ('취업완료', false)
)
SELECT 'kdt_mart.status' AS source_column, * FROM kdt
UNION ALL SELECT 'kdt_applicants.funnel.context.title', * FROM kdt
UNION ALL SELECT 'kdt_applicants.funnel.context.title', '취업현황제출', false
UNION ALL SELECT 'hh_mart.funnel_status', '결제완료', true
UNION ALL SELECT 'kdt_mart.has_card_yn', 'true', NULL
UNION ALL SELECT 'card_status.status', 'has_card', NULL
