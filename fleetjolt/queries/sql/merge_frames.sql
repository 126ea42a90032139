-- uses: keyed_rows
SELECT vin, crash_date, ts, count(DISTINCT seq) AS source_rows,
    nullif(arg_max(vid, seq), '-10000') AS vid,
    nullif(arg_max(warning_id, seq), '-10000') AS warning_id,
    nullif(arg_max(impctevntsts, seq), -10000) AS impctevntsts,
    nullif(arg_max(impctevntsts_ts, seq), -10000) AS impctevntsts_ts,
    nullif(arg_max(soft_version, seq), '-10000') AS soft_version,
    nullif(arg_max(vehicle_model, seq), '-10000') AS vehicle_model,
    nullif(arg_max(driving_mode, seq), '-10000') AS driving_mode,
    nullif(arg_max("position", seq), '-10000') AS "position",
    nullif(arg_max(totodoacrt, seq) FILTER (NOT isnan(totodoacrt)), -10000) AS totodoacrt,
    nullif(arg_max(driving_duration, seq) FILTER (NOT isnan(driving_duration)), -10000) AS driving_duration,
    nullif(arg_max(ambtraw, seq) FILTER (NOT isnan(ambtraw)), -10000) AS ambtraw,
    nullif(arg_max(expipvswitch, seq), -10000) AS expipvswitch,
    nullif(arg_max(appauthstatus, seq), -10000) AS appauthstatus,
    nullif(arg_max(vehspd, seq) FILTER (NOT isnan(vehspd)), -10000) AS vehspd,
    nullif(arg_max(lonaccr, seq) FILTER (NOT isnan(lonaccr)), -10000) AS lonaccr,
    nullif(arg_max(lataccr, seq) FILTER (NOT isnan(lataccr)), -10000) AS lataccr,
    nullif(arg_max(accrsnsrazre, seq) FILTER (NOT isnan(accrsnsrazre)), -10000) AS accrsnsrazre,
    nullif(arg_max(accrsnsrazfrntle, seq) FILTER (NOT isnan(accrsnsrazfrntle)), -10000) AS accrsnsrazfrntle,
    nullif(arg_max(accrsnsrazfrntri, seq) FILTER (NOT isnan(accrsnsrazfrntri)), -10000) AS accrsnsrazfrntri,
    nullif(arg_max(brkpedlperct, seq) FILTER (NOT isnan(brkpedlperct)), -10000) AS brkpedlperct,
    nullif(arg_max(vcuaccrpedlrat, seq) FILTER (NOT isnan(vcuaccrpedlrat)), -10000) AS vcuaccrpedlrat,
    nullif(arg_max(pinionsteeragl, seq) FILTER (NOT isnan(pinionsteeragl)), -10000) AS pinionsteeragl,
    nullif(arg_max(pinionsteeraglspd, seq) FILTER (NOT isnan(pinionsteeraglspd)), -10000) AS pinionsteeraglspd,
    nullif(arg_max(steerwhltq, seq) FILTER (NOT isnan(steerwhltq)), -10000) AS steerwhltq,
    nullif(arg_max(mstcylpcmp, seq) FILTER (NOT isnan(mstcylpcmp)), -10000) AS mstcylpcmp,
    nullif(arg_max(vcuactgearlvr, seq), -10000) AS vcuactgearlvr,
    nullif(arg_max(drvrbucsts, seq), -10000) AS drvrbucsts,
    nullif(arg_max(drvrocupcysts, seq), -10000) AS drvrocupcysts,
    nullif(arg_max(noasysstsfrmadd, seq), -10000) AS noasysstsfrmadd,
    nullif(arg_max(adsaccstsfrmadd, seq), -10000) AS adsaccstsfrmadd,
    nullif(arg_max(drvpltsysstsfrmadd, seq), -10000) AS drvpltsysstsfrmadd,
    nullif(arg_max(adsaebstsfrmadd, seq), -10000) AS adsaebstsfrmadd,
    nullif(arg_max(adsfcwstsfrmadd, seq), -10000) AS adsfcwstsfrmadd,
    nullif(arg_max(frntletyrepval, seq) FILTER (NOT isnan(frntletyrepval)), -10000) AS frntletyrepval,
    nullif(arg_max(frntrityrepval, seq) FILTER (NOT isnan(frntrityrepval)), -10000) AS frntrityrepval,
    nullif(arg_max(reletyrepval, seq) FILTER (NOT isnan(reletyrepval)), -10000) AS reletyrepval,
    nullif(arg_max(rerityrepval, seq) FILTER (NOT isnan(rerityrepval)), -10000) AS rerityrepval,
    nullif(arg_max(drvrwinperctposn, seq) FILTER (NOT isnan(drvrwinperctposn)), -10000) AS drvrwinperctposn,
    nullif(arg_max(passwinperctposn, seq) FILTER (NOT isnan(passwinperctposn)), -10000) AS passwinperctposn,
    nullif(arg_max(relewinperctposn, seq) FILTER (NOT isnan(relewinperctposn)), -10000) AS relewinperctposn,
    nullif(arg_max(reriwinperctposn, seq) FILTER (NOT isnan(reriwinperctposn)), -10000) AS reriwinperctposn,
    nullif(arg_max(doordrvrsts, seq), -10000) AS doordrvrsts,
    nullif(arg_max(doorpasssts, seq), -10000) AS doorpasssts,
    nullif(arg_max(doorlerests, seq), -10000) AS doorlerests,
    nullif(arg_max(doorrirests, seq), -10000) AS doorrirests,
    nullif(arg_max(stsofindcr, seq), -10000) AS stsofindcr,
    nullif(arg_max(vcuhvst, seq), -10000) AS vcuhvst,
    nullif(arg_max(hvbattinsulrn, seq) FILTER (NOT isnan(hvbattinsulrn)), -10000) AS hvbattinsulrn,
    nullif(arg_max(frntmotmodsts, seq), -10000) AS frntmotmodsts,
    nullif(arg_max(remotmodsts, seq), -10000) AS remotmodsts
FROM keyed_rows
GROUP BY vin, crash_date, ts
